import re
from collections import Counter

from tagpulse.llm.quality_rules import judge

from .rows import ODD_TEXTS, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [*ODD_TEXTS, prose(1, 80), prose(2, 30) * 3, "a b c d a b c a b c e", "# | $ % & * <>" * 20, "x y\n" * 40,
         "the tion of an and sting to " * 2 + prose(3, 60), "one\ttwo\x0bthree\r\none\ttwo\x0bthree\n \n"]


def plain(text):
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 2 * len(covered) > len(words))


def test_counts_match_a_plain_reading(spark):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in judge(frame(spark, TEXTS)).collect():
        assert tuple(row[c] for c in columns) == plain(TEXTS[row.doc_id] or "")


def test_prose_stays_and_junk_goes(spark):
    good = "the river and the town of old, for it was in the hills. " + prose(5, 200)
    texts = [good, good + " | $ # %" * 20, prose(6, 20), prose(7, 300).replace("the", "qua")]
    rows = {row.doc_id: row for row in judge(frame(spark, texts)).collect()}
    assert rows[0].kept and rows[0].broken == []
    assert rows[1].broken == ["symbols"] and not rows[1].base_failed
    assert rows[2].broken == ["few words"] or rows[2].base_failed
    assert not rows[3].kept and "stop words" in rows[3].broken
