"""Quality rules, secrets and page text on small made-up rows."""

import random

from pyspark.sql import functions as F

from stormcast.llm.page_text import extract_text, page_blocks
from stormcast.llm.quality_rules import fit_rules, judge_quality, learn_rules, text_statistics
from stormcast.llm.secret_scan import add_spans, find_patterns, fit_models, pattern_samples, redacted, spans_text


def test_statistics_by_hand(spark):
    docs = spark.createDataFrame([
        (1, "a b c x a b c", 9), (2, None, 9), (3, " \n\t", 9), (4, "one\none\n\n\ntwo #$", 9), (5, "u u u u", 9)],
        "doc_id long, text string, n_words int")
    found = {row["doc_id"]: tuple(row[name] for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        for row in text_statistics(docs).collect()}
    assert found == {1: (7, 7, 0, 0, 6), 2: (0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0), 4: (4, 11, 2, 1, 0), 5: (4, 4, 0, 0, 4)}


def _labelled(rng, n):
    """Made-up documents: good prose, and bad ones that shout or are full of signs."""
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(500)}" for _ in range(70)]
        kind = i % 4
        text = " ".join(words) if kind > 1 else "!! ".join(words).upper() if kind else "### ".join(words)
        rows.append((i, text, int(kind > 1)))
    return rows


def test_rules_hold_on_documents_not_seen(spark):
    rows = _labelled(random.Random(1), 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = fit_rules(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    held_out = judge_quality(docs.where("doc_id >= 200"), rules)
    assert rules and held_out.where("kept != (quality = 1)").count() == 0


def test_no_labels_no_rules(spark):
    docs = spark.createDataFrame([(1, "a " * 60 + "b"), (2, "short")], "doc_id long, text string")
    rules = fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == [] and learn_rules([{"x": 1, "bad": 0}], ["x"]) == []
    assert {row["doc_id"]: row["kept"] for row in judge_quality(docs, rules).collect()} == {1: False, 2: False}


def test_secrets_and_random_strings(spark):
    """The credentials are made up for the test."""
    rng, alphabet = random.Random(2), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    draw = lambda n, chars=alphabet: "".join(rng.choice(chars) for _ in range(n))
    plain = ["internationalisation", "getConfigurationManager", "responsibilities_and_roles", "uncharacteristically"]
    docs = [(i, f"é {rng.choice(plain)} Password = '{draw(20)}'") for i in range(300)]
    unmarked = draw(40)
    docs += [(900, f"see {unmarked} now"), (901, "AKIA" + "Z9" * 8 + " token: short"), (902, None), (903, ""),
             (904, " ".join(plain))]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_patterns(rows)
    scanned = add_spans(found, fit_models(pattern_samples(found, rows))).select(
        "doc_id", spans_text(F.col("spans")).alias("spans"), redacted(F.col("text"), F.col("spans")).alias("text"))
    rows = {row["doc_id"]: row for row in scanned.collect()}
    assert rows[900]["spans"] == "random:4:44" and rows[900]["text"] == "see [secret] now"
    assert rows[901]["spans"] == "access:0:20"
    assert rows[902]["spans"] == rows[903]["spans"] == rows[904]["spans"] == "" and rows[902]["text"] is None
    kind, start, end = rows[0]["spans"].split(",")[0].split(":")
    assert kind == "assign" and docs[0][1][int(start):int(end)].startswith("Password = '")


def test_unmarked_random_strings_are_found_at_any_size(spark):
    """Made-up keys, bare in a third of the texts: as many are found in a small corpus as in a large one."""
    rng, letters = random.Random(9), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choice(letters) for _ in range(n))
    names = ["getConfigurationManager", "responsibilities_and_roles", "uncharacteristically", "internationalisation"]
    words = ["weather", "forecast", "lightning", "continued", "observation", "southern", "northern", "thunderstorm", "reported"]
    shares = []
    for size in (150, 15_000):
        prose = lambda: " ".join(rng.choices(words, k=12))
        docs = spark.createDataFrame([(i, f"{prose()} {rng.choice(names)} " + (key(32) if i % 3 == 0 else f"token={key(20)}"))
                                      for i in range(size)], "doc_id long, text string")
        found = find_patterns(docs).cache()
        counts = add_spans(found, fit_models(pattern_samples(found, docs))).selectExpr(
            "doc_id % 3 = 0 as bare", "size(filter(spans, s -> s.kind = 3)) as n").groupBy("bare").agg(F.avg("n").alias("n"))
        share = {row.bare: row.n for row in counts.collect()}
        assert share[False] == 0
        shares.append(share[True])
    assert min(shares) > 0.95


def test_many_matches_in_one_text(spark):
    """Forty thousand made-up hexadecimal strings in a row."""
    docs = spark.range(1).selectExpr("id", "repeat('0123456789abcdef ', 40000) as text")
    row = find_patterns(docs).selectExpr("size(base) as n", "base[39999].start as last").first()
    assert (row.n, row.last) == (40_000, 17 * 39_999)


def _page(i, extra=""):
    return (f"<html><head><title>t{i}</title></head><body><header>Site</header><div class='nav-bar'>Home</div>"
            f"<p>All rights reserved</p><div class=content><h1>Head {i}</h1><p>Body &amp; text\n {i}<p>More<br>{i}</p>"
            f"<p>Read our terms</p><div id='comments'><p>Nice {i}</p></div>{extra}</div><footer>f{i}</footer></body>")


def test_template_text_is_left_out(spark):
    pages = [(i, f"https://a.example/{i}", _page(i)) for i in range(12)]
    pages += [(50, "https://b.example/", _page(50)), (51, None, None), (52, "bad url", ""), (53, "https://c.example", "just text")]
    rows = {row["page_id"]: row for row in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3]["text"] == "Head 3\nBody & text 3\nMore 3"
    assert rows[50]["text"] == "Head 50\nBody & text 50\nMore 50\nRead our terms"  # one page shows no template
    assert rows[51]["text"] == rows[52]["text"] == "" and rows[53]["text"] == "just text"
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())


def test_copies_of_a_page_keep_their_text(spark):
    """One host has only copies, the other also different pages; each copied article has an id of its own."""
    copy = "<html><body><p>Visit {0}</p><article id=post-7><h1>Storm</h1><p>Same report</p></article></body>"
    other = "<html><body><p>Visit {0}</p><article id=post-{0}><p>Report {0}</p><p>Terms</p></article></body>"
    pages = [(i, f"https://{host}.example/{i}", copy.format(i)) for host, first in (("a", 0), ("b", 100))
             for i in range(first, first + 12)]
    pages += [(i, f"https://b.example/{i}", other.format(i)) for i in range(200, 212)]
    rows = {row["page_id"]: row["text"] for row in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all("Storm\nSame report" in rows[i] for i in (*range(12), *range(100, 112)))
    assert all(f"Report {i}" in rows[i] for i in range(200, 212))


def test_template_shows_the_main_text_of_pages_without_telling_names(spark):
    """Made-up pages whose elements are all plain divs; menus, notices and notes differ from page to page."""
    page = ('<html><body><div class="a1"><div class="a2">Go {0}</div><div class="a2">Up {0}</div></div><div class="a3">Buy {0}'
            '</div><div class="a4"><div class="a5">Head {0}</div>{1}</div><div class="a6">Seen {0} times</div></body></html>')
    pages = [(i, f"https://a.example/{i}", page.format(i, f"<p>Long report number {i}</p>" * (i % 4))) for i in range(12)]
    rows = {row["page_id"]: row["text"] for row in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {i: "\n".join([f"Head {i}"] + [f"Long report number {i}"] * (i % 4)) for i in range(12)}


def test_page_text_of_no_rows_and_repeated_rows(spark):
    schema = "page_id long, url string, html string, host string, text string"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "https://a.example", "<p>one</p>", "x", "y"), (1, "https://a.example", "<p>one</p>", "x", "y"),
            (None, None, "<p>" + "long " * 300_000 + "</p>", None, None)]
    found = sorted((row["page_id"] or 0, row["n_chars"]) for row in extract_text(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, 1_499_999), (1, 3), (1, 3)]


def test_page_without_article_leaves_the_others_alone(spark):
    page = ("<html><body><div>Seen {0} times</div><article><header><h1>Head {0}</h1></header><p>Report {0}</p></article>"
            "</body></html>")
    pages = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    pages.append((50, "https://a.example/gone", "<html><body><p>Not found</p></body></html>"))
    rows = {row["page_id"]: row["text"] for row in extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {i: f"Head {i}\nReport {i}" for i in range(12)} | {50: "Not found"}


def test_blocks_of_broken_markup():
    blocks, _ = page_blocks("<p>a < b<script>var x='<p>no</p>'</script><p title='>'>c<!-- d --></div>e<td")
    assert [text for _, text in blocks] == ["a < b", "c", "e<td"]
