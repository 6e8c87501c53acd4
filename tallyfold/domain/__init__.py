"""Domain logic for the game power catalogue and ship passenger datasets."""
