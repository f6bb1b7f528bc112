"""Document measures against plain Python, and verdicts on hosts."""

import re
from collections import Counter

from fidelis.llm import host_rules
from tests.llm.rows import SCHEMA, documents, frame, words


def measured(text):
    w = words(text)
    grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    count, covered = Counter(grams), set()
    for i, g in enumerate(grams):
        if count[g] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rows = documents()
    texts = {r[0]: r[1] for r in rows}
    got = host_rules.quality_report(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = measured(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "short", "en", "bad", "") for i in range(95)] + [(95, good, "en", "bad", "")]
    rows += [(100 + i, good + f" {i}", "en", f"good{i % 4}", "") for i in range(400)]
    rows += [(600, "short", "en", "tiny", ""), (601, good, "en", None, "")]
    docs = frame(spark, rows)
    report = {r.doc_id: r for r in host_rules.quality_report(docs).collect()}
    assert not report[95].base_failed and not report[95].kept
    assert report[600].host_rate < report[95].host_rate and report[601].kept
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, r in report.items() if r.kept}


def test_symbols_and_repeated_lines_fail_documents_and_hosts(spark):
    good = [f"word{i}" for i in range(60)]
    parts = [" ".join(good[i : i + 10]) for i in range(0, 60, 10)]
    # Junk made up for the test.
    texts = {0: " ".join(good) + " #*$%&|", 1: " ".join(good) + " #*$%&|<>"}
    texts |= {k: "\n".join(x + "\nmenu" * (i < k + 2) for i, x in enumerate(parts)) for k in (2, 3)}
    rows = [(i, text, "en", "a", "") for i, text in texts.items()]
    rows += [(10 + i, texts[1], "en", "junk", "") for i in range(99)] + [(200, texts[0], "en", "junk", "")]
    rows += [(300 + i, texts[0], "en", f"good{i % 4}", "") for i in range(400)]
    docs = frame(spark, rows)
    report = {r.doc_id: r for r in host_rules.quality_report(docs).collect()}
    assert not any(r.base_failed for r in report.values())
    assert [report[i].kept for i in texts] == [True, False, True, False]
    assert report[200].host_rate > host_rules.MOST_FAILING and not report[200].kept
    assert {r.doc_id for r in host_rules.keep_good_documents(docs).collect()} == {d for d, r in report.items() if r.kept}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert host_rules.quality_report(empty).count() == 0
    assert host_rules.keep_good_documents(empty).count() == 0
