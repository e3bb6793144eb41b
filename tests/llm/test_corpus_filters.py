"""Address rules, licences, recurring lines and benchmark passages against plain Python versions."""

from __future__ import annotations

import re

import pytest

from feira.llm import decontaminate, licenses, line_templates, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def benchmark(spark):
    long = " ".join(f"word{k}" for k in range(30))
    rows = [(1, long), (2, "Short item É"), (3, None), (4, "..."), (5, long + " tail"), (6, "solo")]
    return spark.createDataFrame(rows, "item_id long, text string")


DOCUMENTS = [
    (1, "before " + ", ".join(f"Word{k}" for k in range(5, 20)) + " after"),
    (2, "it has a short  ITEM É in it, and short item E"),
    (3, None),
    (4, ""),
    (5, "nothing to see " * 50),
    (5, "nothing to see " * 50),
    (6, " ".join(f"word{k}" for k in range(30)) + " solo" + " filler" * 900),
    (7, "soloist solo."),
    (8, " ".join(f"word{k}" for k in range(12))),
    (9, "x " * 700 + " ".join(f"word{k}" for k in range(17, 30)) + " tail"),
]


def expected_hits(text, items):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text))
        size = min(13, len(own))
        for a in range(len(own) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == own[a : a + size]:
                    hit |= set(range(b, b + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 24, 200])
def test_benchmark_words_match_a_plain_search(spark, benchmark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", block_bytes)
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    items = [tuple(r) for r in benchmark.collect()]
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_matches(docs, benchmark).collect())
    assert got == sorted((d, *expected_hits(t, items)) for d, t in DOCUMENTS)


def test_uncontaminated_documents_keep_their_columns(spark, benchmark):
    docs = spark.createDataFrame([(d, t, 7) for d, t in DOCUMENTS], "doc_id long, text string, n_words int")
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 5, 6, 8, 9]
    assert decontaminate.without_contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.without_contaminated(docs, benchmark.limit(0)).count() == len(DOCUMENTS)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block")]


def test_url_rules_match_a_plain_version(spark):
    urls = [None, "", "no-scheme.com/en/", "http://EXAMPLE.com/en/x", "https://www.example.com/en/?a#b", "ftp://a.example.com/en", "x://net/es/", "x://a.net/en?q", "x://a.net/E", "x://com", "x://badexample.com/en/", "a://b://net/e", "x://É.NET/e", "x://net?/e"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls + urls[:4])], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")

    def judge(url):
        m = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if url and "://" in url else None
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fits = [(-len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(min(fits)[1:] if fits else (None, "allow")))

    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {k: judge(u) for k, u in enumerate(urls + urls[:4])}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_bloom_filter_passes_every_listed_key_and_few_others(spark):
    table = url_filter.bloom_filter(spark.range(20000).selectExpr("cast(id as string) key"))
    hashes = spark.range(40000).selectExpr("xxhash64(cast(id as string)) h").toPandas()["h"].to_numpy()
    block, masks = url_filter._places(hashes, len(table))
    passed = ((table[block] & masks) == masks).all(1)
    assert passed[:20000].all() and passed[20000:].mean() < 0.02


def test_licenses_are_found_in_any_spelling(spark):
    rows = [
        (1, "Copyright (c) 2001 Someone\n" + licenses.PERMISSION_TEXT.upper().replace(",", " ;")),
        (2, "Some text.\nReleased under the MIT licence\nMore."),
        (3, "This work is licensed under the GNU General Public License version 3"),
        (4, None), (5, ""), (6, "***"), (7, "Released under the MIT License and more"), (None, "Licensed under CC BY 4.0."),
        (8, "Licensed under CC BY-NC 4.0\nlicensed under the apache licence; version 2.0"),
    ]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, license string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.find_licenses(docs).collect()}
    none = ([], None)
    assert got == {1: (["MIT"], "MIT"), 2: (["MIT"], None), 3: (["GPL-3.0"], "GPL-3.0"), 4: none, 5: none, 6: none, 7: none, None: none, 8: (["Apache-2.0", "CC-BY-NC-4.0"], None)}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


OWN = ["Here it begins", "That was then", "A third text", "No more of this", "Who goes there", "Up and away", "Down it went", "The very last"]


def test_recurring_lines_stay_in_the_first_document_only(spark):
    notice = "Page {} of 90 was printed for you on day {} of the year"
    rows = [(k, f"{OWN[k]}\n{notice.format(k, k * 3)}\n\nEnd {k}.") for k in range(8)]
    rows += [(20, None), (21, ""), (22, notice.format(5, 5)), (None, notice.format(1, 1)), (23, "Page 1 of 90 is different from all of the others in every single word")]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, line int")
    result = line_templates.without_recurring_lines(docs, dropped="n")
    got = {r.doc_id: (r.text, r.n) for r in result.collect()}
    assert result.columns == ["doc_id", "text", "line", "n"]
    assert got[0] == (rows[0][1], 0)
    for k in range(1, 8):
        assert notice[:5] not in got[k][0] and OWN[k] in got[k][0] and got[k][1] >= 1
    assert got[20] == (None, 0) and got[21] == ("", 0) and got[22] == ("", 1)
    assert got[None][0] == rows[-2][1] and got[23][0] == rows[-1][1]
    assert line_templates.without_recurring_lines(docs.limit(0)).count() == 0


def dropped_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.n for r in line_templates.without_recurring_lines(docs, dropped="n").collect()}


def test_notices_with_the_same_beginning_are_all_dropped(spark):
    notices = ["Sign up for our weekly letter and never miss a story again", "Sign up for free lessons with teachers from all over the world", "Sign up for an account to save what you like to read"]
    got = dropped_lines(spark, [f"{notices[k % 3]}\nSign up for " + " ".join(f"{chr(97 + k)}{chr(97 + j)}" for j in range(9)) for k in range(24)])
    assert got == {k: int(k > 2) for k in range(24)}


def test_lines_of_numbers_are_dropped_only_if_equal(spark):
    got = dropped_lines(spark, [f"{k} {k * 7} {k + 90}\n{k + 30} {k * 3} 5\nPage {k}\n{k + 1} May 2001" for k in range(10)])
    assert set(got.values()) == {0}
    assert dropped_lines(spark, ["10 20 30"] * 6) == {k: int(k > 0) for k in range(6)}


def test_names_in_a_notice_may_vary(spark):
    names, cities = ["Ana", "Bo", "Cy", "Di", "Ed", "Flo", "Gus"], ["Rome", "Oslo", "Bonn", "Lima", "Kyiv"]
    rows = [f"This was written by {names[k % 7]} in {cities[k % 5]} today" for k in range(60)]
    others = ["This was written " + " ".join(f"{chr(97 + k % 26)}{chr(97 + j)}{k // 26 * 'x'}" for j in range(5)) for k in range(90)]
    got = dropped_lines(spark, rows + others)
    assert got == {k: int(0 < k < 60) for k in range(150)}


def test_licences_are_known_however_their_lines_are_broken(spark):
    import textwrap
    texts = {t: name for name, t in licenses.KNOWN if len(t) > 300}
    heads = ["", "Copyright (c) 2020 John Doe\n\n", "Copyright John Doe\n", "(c) 2020 John Doe. All rights reserved.\n", "© John Doe\n"]
    rows = [(name, heads[width % 5] + "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))) for text, name in texts.items() for width in range(40, 121)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.whole_text for r in licenses.find_licenses(docs).collect()}
    assert [(i, got[i]) for i, (name, _) in enumerate(rows) if got[i] != name] == []
