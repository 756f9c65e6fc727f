"""Small documents that the tests build, with the odd cases every operator has to take."""

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "é ü 漢字 😀 ß", "\x00 nul", "a b c", "x" * 5000]


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    parts = ["an", "the", "ti", "on", "re", "st", "er", "ing", "ou", "sh", "É"]
    text = ["".join(source.choices(parts, k=source.randint(1, 4))) for _ in range(words)]
    return "".join(word + source.choice([" ", " ", " ", ", ", ".\n"]) for word in text)


def edited(text: str, every: int, seed: int) -> str:
    """The text with one word in ``every`` replaced."""
    source = random.Random(seed)
    words = text.split(" ")
    for place in range(source.randrange(every), len(words), every):
        words[place] = f"new{source.randrange(10**6)}"
    return " ".join(words)


def frame(spark, texts, first=0):
    """Documents with ids from ``first``, and extra columns named like ones that operators use inside."""
    rows = [(first + i, text, "mine", 1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string, n int, spans string")
