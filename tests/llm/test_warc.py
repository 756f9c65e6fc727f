import hashlib
from collections import defaultdict

from tagpulse.llm import warc
from tagpulse.llm.stored import new_folder

# Payloads made up to look like records of their own.
FALSE_RECORD = "x" * 1200 + "WARC/1.1\r\nContent-Length: 10\r\n\r\nabc" + "é" * 700 + "\r\n\r\nWARC/1.1\r\nWARC/1.1\r\n"
PAYLOADS = [FALSE_RECORD, FALSE_RECORD + "z", "WARC/1.1\r\n", None, "", "a" * 999, "b" * 1000,
            "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 50]


def test_records_come_back_whole_and_repeats_as_revisits(spark):
    rows = [(i, None if i % 7 == 0 else "http://a/é\r\nX: y", PAYLOADS[i % 8]) for i in range(64)]
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    same = defaultdict(list)
    for i, _, html in rows:
        same[html].append(i)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # records then cross the bounds of what a task reads
    try:
        found = {int(row.id): row for row in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == list(range(64))
    for i, url, html in rows:
        payload, row = (html or "").encode(), found[i]
        original = max(same[html]) if len(payload) >= 1000 else i
        assert (row.size, row.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.url == (url and "http://a/é%0D%0AX: y")
        if original == i:
            assert (row.type, row.refers_to, row.payload) == ("response", None, html or "")
        else:
            assert (row.type, row.refers_to, row.payload) == ("revisit", str(original), None)


def test_no_character_of_an_address_can_end_its_header(spark):
    # Addresses made up to look like further header lines.
    ends = ["\r", "\n", "\x0b", "\x0c", "\x1c", "\x00", "\x85", "\u2028", "\u2029", " ", "\t"]
    rows = [(i, f"http://a/{end}Content-Length: 1", f"page {i}") for i, end in enumerate(ends)]
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1), path)
    found = {int(row.id): (row.url, row.payload) for row in warc.read_archives(spark, path).collect()}
    assert found == {i: ("http://a/" + (end if end == " " else "".join(f"%{b:02X}" for b in end.encode())) + "Content-Length: 1", html)
                     for (i, _, html), end in zip(rows, ends)}


def test_foreign_archives_may_hold_any_separator_in_a_header(spark):
    # A record of another writer, made up for the test.
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:5>\r\nWARC-Target-URI: a\u2028Content-Length: 1\r\n"
    path = new_folder(spark, "test-archives")
    record = f"{head}Content-Length: 9\r\n\r\nA\r\n\r\ntext"
    spark.createDataFrame([(record,)], "value string").write.option("lineSep", "\r\n\r\n").text(path)
    assert [(row.id, row.payload) for row in warc.read_archives(spark, path).collect()] == [("5", "text")]


def test_an_empty_table_gives_an_archive_without_records(spark):
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
