"""Made-up prose."""

import random


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghijklmnoprstuv") for _ in range(rng.randint(2, 9))) for _ in range(n_words)]
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)
