import random


def invented_words(count):
    """Made-up words, the same in every run."""
    chance = random.Random(9)
    return list(dict.fromkeys("".join(chance.choices("abcdefghilmnorstu", k=chance.randrange(3, 9)))
                              for _ in range(count)))
