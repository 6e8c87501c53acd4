"""Read byte-level BPE tokenizer files. The files are only needed on the driver."""

import base64
import json
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level tokenizers use to split text into separately encoded words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks, which are also the token ids, from ``<base64 token> <rank>`` lines."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def _build_byte_decoder() -> dict[str, int]:
    """Build the character-to-byte mapping used by JSON vocabularies.

    Visible Latin-1 bytes represent themselves. The rest use code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    identity_map = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return identity_map | {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read the merges, in rank order, and the special tokens from a tokenizer JSON file."""
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_input = tokenizer.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    if not is_byte_level or modifies_input or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = _build_byte_decoder()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        tuple(bytes(map(byte_decoder.get, part)) for part in pair) for pair in pairs
    ]
    return merges, [token["content"] for token in tokenizer.get("added_tokens", [])]
