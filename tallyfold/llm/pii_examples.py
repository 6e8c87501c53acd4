"""Synthetic labelled lines for training the default tagger without real PII.

Every value is randomly generated from a format. Hard negatives such as dates, versions and
checksums appear as often as PII, so the tagger learns to avoid false positives.
"""

import random
import re
import string
from collections.abc import Iterator

from tallyfold.llm.pii_features import STREET_TYPES
from tallyfold.llm.pii_patterns import Span, is_card_number

# The characters to sample from for each placeholder symbol in a format.
ALPHABETS = {
    "#": string.digits,
    "§": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits * 2,
}
COMMON_WORDS = (
    "the of and to in is it that was for on with as by at de la que le und der".split()
)

# Value formats and context phrases for each kind of PII.
PII_FORMATS = {
    "mailbox": (
        [
            "{w}@{w}.com",
            "{w}.##@{w}#.{w}.org",
            "{w}.{w}@{w}.{w}",
            "{w}_{w}#@{w}-{w}.co.uk",
        ]
        + ["{w} [at] {w} [dot] com", "{w}.{w} (at) {w}.org", "{w}[at]{w}[dot]{w}"],
        ["{}", "{}", "mail {}", "<{}>"],
    ),
    "host": (
        [
            "{o}.{o}.{o}.{o}",
            "{o}.{o}.{o}.{o}",
            ":".join(["~~~~"] * 8),
            "2001:db8::~~~:~~~~",
        ],
        ["{}", "{}", "from {}", "IP: {}"],
    ),
    "account": (["{card}", "{card}", "{iban}"], ["{}", "{}", "card {}", "account: {}"]),
    "telephone": (
        ["+1 (§##) §##-####", "+## ## #### ####", "+## ### #######", "+1-§##-§##-####"]
        + ["+###########", "(§##) §##-####", "§##-§##-####", "§##.§##.####"]
        + ["0§# #### ####", "0§ ## ## ## ##", "0§## #######"],
        ["{}", "{}", "call {}", "Tel: {}", "phone {}"],
    ),
    "identifier": (["§##-##-####"], ["{}", "SSN {}", "SSN: {}"]),
    "secret": (
        ["~" * 32, "~" * 40, "*" * 12, "*" * 24, "*" * 40, "^" * 20, "{w}_" + "*" * 32],
        [
            'token = "{}"',
            'api_key = "{}"',
            "password: {}",
            "secret={}",
            "Bearer {}",
            "key: {}",
        ],
    ),
    "person": (
        ["{W} {W}", "{W} {W}", "{W}"],
        [
            "Mr. {}",
            "Mrs. {}",
            "Ms {}",
            "Dr. {}",
            "Prof. {}",
            "my name is {}",
            "Name: {}",
        ],
    ),
    "street": (
        ["§# {W} {street}", "§### {W} {street}", "§## {W} {W} {street}"],
        ["{}", "at {}"],
    ),
}
HARD_NEGATIVE_FORMATS = [
    *(
        "§",
        "§#",
        "§##",
        "19##",
        "#####",
        "§#%",
        "$§#.##",
        "§,###,###",
        "§.#####",
        "(19##)",
        "+§#",
    ),
    *(
        "20##-0#-1#",
        "1#/0#/20##",
        "1#.0#.20##",
        "1#:3#:0#",
        "19##-20##",
        "pages §##-§##",
    ),
    *(
        "Version §.#",
        "version §",
        "v§.#.##",
        "{W}-{W} §.#",
        "{W} §",
        "§# {W} {W}",
        "§## {W}",
    ),
    *(
        "§#.{o}.9##.{o}",
        "9##.{o}.{o}.{o}",
        "{o}.{o}.{o}.3##",
        "§# §## §# §### §",
        "§ + § = §#",
    ),
    *(
        "20## {W} {W}",
        "the 19## {W} {W}",
        "§## {W} {W} {W}",
        "at §# {W} {W}",
        "{n} {n} {n} {n}",
    ),
    *(
        "{n} {n} {n}",
        "{n} {n} {n} {n} {n} {n}",
        "§# §# §# §# §#",
        "§## §### §###",
        "§### §######",
    ),
    *("{decoy}", "{decoy}", "{decoy}", "order §#########", "ISBN 978-#-###-#####-#"),
    *(
        "commit " + "~" * 40,
        "md5: " + "~" * 32,
        "~" * 40,
        'id = "' + "~" * 32 + '"',
        "*" * 12,
    ),
    *(
        "@{w}",
        "{w} @ {w}",
        "{w}#",
        "{w}_##",
        "the name is {w}",
        "token = §#",
        "key: {w}#",
    ),
]


class _PlaceholderSampler:
    """Fills format placeholders with random values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def fill(self, template: str) -> str:
        choice = self.random.choice
        expanded = "".join(choice(ALPHABETS.get(symbol, symbol)) for symbol in template)
        return re.sub(r"\{(\w+)\}", lambda match: self._part(match[1]), expanded)

    def _grouped(self, text: str, separators: list[str]) -> str:
        return self.random.choice(separators).join(re.findall(".{1,4}", text))

    def _part(self, name: str) -> str:
        choice = self.random.choice
        if name in ("card", "decoy"):
            body = self.fill("§" + "#" * choice([13, 14, 14, 14]))
            check_digits = [
                d for d in string.digits if is_card_number(body + d) == (name == "card")
            ]
            return self._grouped(body + choice(check_digits), ["", "", " ", "-"])
        if name == "iban":
            body = self.fill("#" * 18)
            return self._grouped(
                f"DE{98 - int(body + '131400') % 97:02d}{body}", ["", " "]
            )
        if name == "o":
            return str(self.random.randrange(choice([10, 256, 256])))
        if name == "n":
            return str(self.random.randrange(10 ** self.random.randint(1, 5)))
        if name == "street":
            return choice(STREET_TYPES)
        syllables = range(self.random.randint(2, 4))
        word = "".join(
            choice("bcdfghklmnprstvz") + choice("aeiouaeioué") for _ in syllables
        )
        return word.title() if name == "W" else word

    def prose(self) -> str:
        """Generate up to a few filler words, with occasional commas and sentence breaks."""
        formats = ["{w}"] * 6 + [
            "{w},",
            "{w}. {W}",
            *self.random.sample(COMMON_WORDS, 4),
        ]
        return self.fill(
            " ".join(self.random.choices(formats, k=self.random.randint(0, 5)))
        )


def synthetic_examples(count: int, seed: int = 17) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic lines and their PII spans. Each has one or two PII or hard negative values."""
    sampler = _PlaceholderSampler(seed)
    choice = sampler.random.choice
    for _ in range(count):
        line, spans = sampler.prose().capitalize(), []
        for _ in range(choice([1, 1, 2])):
            line += " " if line else ""
            if kind := choice([None, choice(list(PII_FORMATS))]):
                value_format, phrase = map(choice, PII_FORMATS[kind])
                value = sampler.fill(value_format)
                start = len(line) + phrase.index("{}")
                spans.append(Span(kind, start, start + len(value)))
                line += phrase.format(value)
            else:
                line += sampler.fill(choice(HARD_NEGATIVE_FORMATS))
            line = f"{line}{choice(['', '', '', ',', '.'])} {sampler.prose()}".rstrip()
        yield line, spans
