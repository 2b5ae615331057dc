"""Operators that judge or rewrite single texts, against plain re-computations on small rows."""

import collections
import hashlib
import random
import re
import time

from ledgerlens.llm import page_text, quality_rules, secrets, token_counts

ODD_TEXTS = [None, "", " \n\t ", "one", "é à b", "a\x0bb\x0cc", "same line\nsame line\n\nsame line", "x " * 30000]


def _windows_repeat(words, k=5):
    seen = collections.Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return len({i + j for i in range(len(words) - k + 1) if seen[tuple(words[i:i + k])] > 1 for j in range(k)})


def test_quality_counts_match_a_plain_recount(documents):
    texts = ODD_TEXTS + ["a b c d e f a b c d e", "# * $ words | here <tag> & 5%", "good words in a short sentence that says a little"]
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == _windows_repeat(words)
        assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_rules_learn_to_tell_junk_from_prose(documents):
    rng = random.Random(1)
    prose = [" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(60)) + "." for _ in range(80)]
    junk = [" ".join(w + "***" for w in p.split()) for p in prose[:15]] + [p.upper().replace(" ", "!! ") for p in prose[15:25]]
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(documents(prose + junk)).collect()}
    assert [kept[i] for i in range(len(prose))] == [True] * len(prose)
    assert not any(kept[i] for i in range(len(prose), len(prose) + len(junk)))


def test_keep_good_leaves_other_columns_alone_and_accepts_an_empty_table(documents):
    text = "plain words that make up one sentence of more than ten words altogether"
    docs = documents([text, "too short"]).withColumnRenamed("n_chars", "quality")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_token_counts_equal_greedy_longest_match(documents):
    first, later = token_counts.read_vocabulary()

    def greedy(word):
        at, n, pieces = 0, 0, first
        while at < len(word):
            at = next(end for end in range(len(word), at, -1) if word[at:end] in pieces)
            n, pieces = n + 1, later
        return n

    texts = ODD_TEXTS[:-1] + ["unbelievable internationalisation, naïve 漢字 antidisestablishmentarianism", "1234567 !!??"]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert got[i] == (len(words), sum(map(greedy, words)))


def test_trigram_queries_hold_what_every_match_needs():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [{frozenset({"aki", "kia"})}]
    assert secrets.trigram_query("(abc|xyz)?") == []


def test_secrets_are_found_where_they_stand(documents):
    # These credentials are made up for the test.
    texts = [None, "", "é password = 'abcdefghijkl'", "TOKEN:short then token=0123456789abcdef01", "AKIA" + "Z" * 16,
             "0123456789abcdef", "-----BEGIN RSA PRIVATE KEY-----", "a passwordless token"]
    rows = [r.spans for r in secrets.secret_digest(documents(texts)).orderBy("doc_id").collect()]
    assert rows == ["", "", "assign:2:26", "assign:17:41,hex:23:41", "access:0:20", "hex:0:16", "private_key:0:31", ""]
    row = secrets.secret_digest(documents(texts)).filter("doc_id = 3").first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert row.base_sha256 == hashlib.sha256(b"assign:17:41,hex:23:41").hexdigest()


def test_secrets_are_found_without_an_id(documents):
    # These credentials are made up for the test.
    docs = documents(["password = 'abcdefghijkl'", "AKIA" + "Z" * 16, "nothing"]).selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert sorted(r.spans for r in secrets.secret_digest(docs).collect()) == ["", "access:0:20", "assign:0:24"]


def test_logins_in_urls_have_any_length_and_scheme(documents):
    # These credentials are made up for the test.
    logins = [f"https://bot:{'x' * 93}@h", f"https://{'u' * 80}:p@h", "redis://:pw@h", "postgresql+psycopg2://u:p@h", "S3://u:p@h"]
    texts = [f"see ..{x}" for x in logins] + ["http://host:80/a@b", "a1+" * 300000 + "://", "://u:" * 200000]
    rows = [r.spans for r in secrets.find_secrets(documents(texts)).orderBy("doc_id").collect()]
    assert [[(s.start, s.end) for s in r if s.kind == "url_login"] for r in rows] == [
        *[[(6, 6 + x.index("@") + 1)] for x in logins], [], [], []]


def test_article_is_kept_whole_and_the_rest_goes(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A  &amp; B</h1>"
            "<p>one <b>two</b>\n three<br>four<script>x='</p>'</script></p><div class=comments>Nice</div></article>"
            "<footer>F</footer></body>")
    rows = [(1, "http://h.example/a", page), (2, None, None), (3, "http://h.example/b", ""), (4, "bad", "loose text")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three\nfour", 2: "", 3: "", 4: "loose text"}


def test_class_names_and_open_markup_never_cost_an_article():
    article = "<article class='post category-search'><p>one</p><div class='comments'>Nice</div></article>"
    for page in (f"<div class='layout has-sidebar'>{article}</div>", f"<div class='sidebar'>{article}</div>",
                 f"<head><title>t</title><meta charset=utf-8><body>{article}", f"<head><style>x</style>{article}",
                 f"<svg class='a>b'/>{article}", f"<svg><path d=''/>icon</svg>{article}"):
        assert page_text.blocks(page)[0] == ["one"], page
    assert page_text.blocks("<div id=search><main class=login>text</main></div>") == (["text"], [], [0])
    assert page_text.blocks("<article>a<div class=related>b<article>c</article></div>d</article>") == (["a", "d"], [], [0, 0])


def test_pages_without_an_article_lose_what_their_neighbour_shares(spark):
    page = "<div>Site name</div><p>own text {}</p><p>more {}</p><div>All rights reserved</div>"
    rows = [(i, f"http://h.example/x/{i}", page.format(i, i)) for i in range(6)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"own text {i}\nmore {i}" for i in range(6)}


def test_copies_without_an_article_keep_their_text(spark):
    page = "<div>Site name</div><p>own text {0} that goes on for a while</p><p>more {0}</p><div>All rights reserved</div>"
    rows = [(i, f"http://copies.example/x?page={i}", page.format("x")) for i in range(20)]
    rows += [(20 + i, f"http://mixed.example/{'aab'[i % 3]}?v={i}", page.format("aab"[i % 3])) for i in range(30)]
    for one_partition in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_partition)
        try:
            table = spark.createDataFrame(rows, "page_id long, url string, html string")
            got = {r.page_id: r.text for r in page_text.main_text(table).collect()}
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        own = {c: f"own text {c} that goes on for a while\nmore {c}" for c in "abx"}
        assert got == {i: f"Site name\n{own['x']}\nAll rights reserved" if i < 20 else own["aab"[(i - 20) % 3]] for i in range(50)}


def test_shared_blocks_form_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 10)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert sum(page_text.shared(a, b)) == table[-1][-1]


def test_a_page_of_open_tags_takes_a_moment():
    for page in ("<a " * 350000, "<script " * 120000, "<a '>' " * 140000 + '"', "<div>" * 100000 + "</section>" * 50000, "<" * 1000000):
        began = time.process_time()
        page_text.blocks(page)
        assert time.process_time() - began < 5, page[:20]


def test_repeated_pages_stay_single(spark):
    page = "<div>Site name</div><p>own text {0}</p>"
    rows = [(i // 2, f"http://twice.example/{i // 2}", page.format(i // 2)) for i in range(8)]
    rows += [(9, "http://twice.example/9", None), (9, None, page.format(9)), (None, None, None)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.text for r in got)) == sorted([f"own text {i // 2}" for i in range(8)] + ["", "", "Site name\nown text 9"])


def test_compound_names_tell_asides_inside_an_article():
    for name in ("comment-list", "cookie-notice", "site-sidebar", "ad-slot", "related-posts"):
        page = f"<article class='post category-search'><p>one</p><div class='{name}'>aside</div><div class='has-sidebar'>two</div></article>"
        assert page_text.blocks(page)[0] == ["one", "two"], name
    assert page_text.blocks("<article><div class='menu-card'>all there is</div></article>")[0] == ["all there is"]
    comments = "<div id=c><article class='comment'>Nice</article></div>"
    assert page_text.blocks(f"<article>text</article>{comments}")[0] == ["text"]


def test_parts_that_articles_share_go_and_quotations_stay(spark):
    page = ("<article><h1>Title {0}</h1><p>As everyone knows by now, this is quoted everywhere.</p><p>own text {0} that goes on for a while</p>"
            "<div class='box7'><p>Read our terms</p><p>Call us</p></div><div class='body'><p>Call us</p><p>more {0}</p></div></article>")
    rows = [(i, f"http://parts.example/{i // 2}", page.format(i // 2)) for i in range(12)]
    rows += [(20 + i, f"http://pair.example/{i}", page.format(i)) for i in range(2)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Title {0}\nAs everyone knows by now, this is quoted everywhere.\nown text {0} that goes on for a while\n{1}Call us\nmore {0}"
    # The first and last pages of a host, and their copies, lack a neighbour on one side and keep everything.
    assert got == {i: text.format(i // 2, "" if 2 <= i < 10 else "Read our terms\nCall us\n") for i in range(12)} | {
        20 + i: text.format(i, "Read our terms\nCall us\n") for i in range(2)}
