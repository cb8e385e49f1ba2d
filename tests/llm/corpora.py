"""Synthetic text generators for tests."""

import random

_SYLLABLES = "an be ch de en fu go ha in jo ké lu mi nö or pa qu re st th".split()
_STOP_WORDS = "the of and to a in is it".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with roughly `num_words` words in total."""
    sentences = [
        " ".join(words(rng, rng.randint(6, 14))) for _ in range(num_words // 10 + 1)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_low_quality_text(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(40, 200))
    variants = [
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        f"{tokens[0]} " * 90,
    ]
    return rng.choice(variants)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by random tokens."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)
