import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Makes a random text of ``n`` short words; the same seed gives the same text."""

    def make(n: int, seed: int, letters: str = "abcdefgh") -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))

    return make
