import re

from tagpulse.llm import contamination

from .rows import ODD_TEXTS, frame, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
QUESTION = prose(100, 30)
ITEMS = [("q1", QUESTION), ("q2", "Short, answer"), ("q3", None), ("q4", "?!"), ("q5", QUESTION), (None, prose(101, 14))]
TEXTS = [*ODD_TEXTS, f"{prose(1, 40)} {QUESTION.upper()} {prose(2, 40)}", "a SHORT -- answer. shortanswer", prose(3, 200),
         " ".join(QUESTION.split()[:12]), " ".join(QUESTION.split()[5:20]) + " x " + prose(101, 14)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    found, hit, items = words(text), set(), set()
    for item, content in ITEMS:
        wanted = words(content)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                items.add(item or "null")
    return len(found), sorted(hit), sorted(items)


def check(spark):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = contamination.find_benchmark_text(frame(spark, TEXTS), items.union(items)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert (row.n_words, row.hit, row.items) == plain(text)
        assert sum(len(words(text[span.start:span.end])) for span in row.spans) == len(row.hit)


def test_finds_match_a_plain_search(spark):
    check(spark)


def test_a_large_benchmark_is_scanned_for_in_parts(spark, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_CHARS", 150)
    check(spark)
