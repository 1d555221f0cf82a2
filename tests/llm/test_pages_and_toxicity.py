"""Archives, main text and the toxicity classifier."""

from __future__ import annotations

import hashlib
import html as markup
import math
import os
import random
import re
from collections import Counter

from pyspark.sql import functions

from planalytics.llm import jobs, site_style, toxicity, warc_archive
from planalytics.llm.storage import read_table

from .helpers import by_id, documents

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, folder, small):
    rows = [(x["page_id"] + 100, x["url"], x["html"]) for x in read_table(spark, small, "pages").collect()]
    body = "<p>" + "long enough to repeat " * 10
    rows += [(9, None, body), (3, "http://a.example/ b\r\nX: y", body), (5, "u", body), (6, "u", None), (7, "u", ""), (8, "u", "short"), (10, "u", "short"), (11, "u", "é\r\n\r\n" * 50)]
    got = warc_archive.read_archives(warc_archive.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)).collect()
    first: dict[bytes, int] = {}
    for i, _, text in sorted(rows):
        first.setdefault((text or "").encode(), i)
    want = []
    for i, _, text in rows:
        raw = (text or "").encode()
        to = first[raw] if len(raw) >= 100 and first[raw] != i else None
        want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if to else "response", to))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_archives_of_odd_rows(spark, folder):
    rows = [(None, None, None), (None, "u", "y" * 200), (1, "u", "y" * 200), (1, "u", "y" * 200)]
    got = warc_archive.read_archives(warc_archive.write_archives(spark.createDataFrame(rows, PAGES), f"{folder}/a")).collect()
    assert len(got) == 4 and all(x["record_type"] == "response" for x in got)
    none = spark.createDataFrame([], PAGES)
    assert warc_archive.read_archives(warc_archive.write_archives(none, f"{folder}/b")).collect() == []


def test_main_text_of_stored_pages(spark, small):
    got = by_id(jobs.page_text(spark, small), "page_id")
    for x in read_table(spark, small, "pages").collect():
        article = re.search(r"(?s)<article>(.*?)(</article>|\Z)", x["html"])[1]
        blocks = [" ".join(markup.unescape(re.sub("<[^>]*>", " ", y)).split()) for y in re.split(r"</?(?:p|h1)>", article)]
        assert got[x["page_id"]]["text"] == "\n".join(filter(None, blocks))
        assert got[x["page_id"]]["n_chars"] == len(got[x["page_id"]]["text"])


def test_repeated_branches_go(spark, folder):
    """A box that no markup gives away repeats on every page; the story beside it doesn't."""
    page = '<html><body><div class="x1"><ul><li>Home<li>About us</ul></div><div class="x2"><p>Story {i} &amp; more<p>of <i>it</i>{i}</div><script>a<b</script></body>'
    rows = [(i, f"http://site.example/{i}", page.format(i=i)) for i in range(60)]
    rows += [(100, "http://other.example/", page.format(i=7)), (101, None, None), (102, "", ""), (103, "u", "plain &lt;text&gt; without tags < 5")]
    rows += [(104, "u", "<article><h1>T</h1><p>a<br>b<div class='comments'><p>me too</div><p>c</article><form>x</form><footer>f")]
    got = by_id(site_style.extract_text(spark.createDataFrame(rows, PAGES), folder), "page_id")
    assert all(got[i]["text"] == f"Story {i} & more\nof it{i}" for i in range(60))
    assert got[100]["text"] == "Home\nAbout us\nStory 7 & more\nof it7"
    assert (got[101]["text"], got[102]["text"]) == ("", "")
    assert got[103]["text"] == "plain <text> without tags < 5"
    assert got[104]["text"] == "T\na b\nc"
    assert site_style.extract_text(spark.createDataFrame([], PAGES), f"{folder}/none").collect() == []


def texts(spark, folder, pages: list[str]) -> list[str]:
    """Main texts of pages of one host."""
    rows = [(i, f"http://site.example/{i}", x) for i, x in enumerate(pages)]
    got = by_id(site_style.extract_text(spark.createDataFrame(rows, PAGES), folder), "page_id")
    return [got[i]["text"] for i in range(len(pages))]


def test_copies_of_a_page_count_once(spark, folder):
    page = "<html><body><div class='x1'>Home</div><div class='x2'><p>Story {}</div></body>"
    stories = [*range(40), *[7] * 900]
    assert texts(spark, folder, [page.format(i) for i in stories]) == [f"Story {i}" for i in stories]


def test_recurring_parts_of_an_article_stay(spark, folder):
    page = "<body><div class='x1'>Home</div><article><h2>Ingredients</h2><ul><li>Salt<li>{0} eggs</ul><p>Dish {0}</p><div class='comments'>Yum {0}</div></article></body>"
    assert texts(spark, folder, [page.format(i) for i in range(60)]) == [f"Ingredients\nSalt\n{i} eggs\nDish {i}" for i in range(60)]


def test_head_without_end_tag(spark, folder):
    head = "<html><head><title>T</title><noscript><img src=x></noscript><meta charset=utf-8>"
    starts = ["<body><p>", "<p>", "<article>", "", "</head><body>", "<noscript><link><body>"]
    assert texts(spark, folder, [f"{head}{x}Story" for x in starts]) == ["Story"] * len(starts)


def test_words_in_classes_do_not_cut_an_article(spark, folder):
    wrapped = "<div class='content-sidebar-wrap'><div class='ad'>Buy {0}</div><main><p>Story {0}</main></div><footer>f</footer>"
    inherited = "<body class='right-sidebar'><div><article><p>Story {0}</article></div><div id='comments'><article class='comment'>Yum {0}</article></div>"
    tagged = "<body class='search'><form><article class='tag-social'><p>Story {0}</article></form><nav>Home</nav>"
    pages = [x.format(i) for i, x in enumerate([wrapped, inherited, tagged])]
    assert texts(spark, f"{folder}/few", pages) == [f"Story {i}" for i in range(3)]
    undeclared = "<body class='right-sidebar'><div class='social-story'><p>Story {0}</div><div class='social-links'><p>Share</div>"
    assert texts(spark, f"{folder}/many", [undeclared.format(i) for i in range(60)]) == [f"Story {i}" for i in range(60)]


def test_names_that_only_contain_a_telling_word(spark, folder):
    """On a single page such a branch stays; on many pages of a site its importance decides."""
    page = "<article><h1>Title</h1><div {}><p>Story</div><div class='ad-banner'>Buy</div><div id='comment-list'>Yum</div></article><div class='site-footer'>f</div>"
    names = ["class='entry-content no-sidebar'", "class='post ad-free'", "id='search-algorithms'", "class='social-story'"]
    assert texts(spark, f"{folder}/few", [page.format(x) for x in names]) == ["Title\nStory"] * len(names)
    page = "<article><div class='social-story'><p>Story {0}</div><div class='social-links'><p>Share</div></article>"
    pages = [page.format(i) for i in range(40)]
    assert texts(spark, f"{folder}/many", pages) == [f"Story {i}" for i in range(40)]
    assert site_style.main_text(pages[7]) == "Story 7\nShare"


def test_importance_against_a_plain_computation(spark):
    pages = [f"<div class='a'>Home {i % 3}</div><div class='b'><p>{'x' * i}</p>{'<ul></ul>' * (i % 2)}</div><nav>Menu {i % 5}</nav>" for i in range(1, 31)]
    rows = [(i, f"http://site.example/{i}", x) for i, x in enumerate([*pages, pages[3], pages[3]])]
    shown = spark.createDataFrame(rows, PAGES).select("html", site_style.host(functions.col("url")).alias("host"))
    got = {x["node"]: x["importance"] for x in site_style.style_tree(shown).collect()}

    def importance(content: list, style: list, assumed: int) -> float:
        parts = [-sum(n / 30 * math.log(n / 30) for n in Counter(x).values()) / math.log(30) for x in (content, style)]
        return (30 * (0.9 * parts[0] + 0.1 * parts[1]) + assumed) / 38

    numbers, same = range(1, 31), [0] * 30
    want = {
        site_style.node("/div.a", "").name: importance([i % 3 for i in numbers], same, 8),
        site_style.node("/div.b", "").name: importance(list(numbers), [i % 2 for i in numbers], 8),
        site_style.node("/div.b/p", "").name: importance(list(numbers), same, 8),
        site_style.node("/nav", "aside").name: importance([i % 5 for i in numbers], same, 0),
    }
    assert got.keys() == want.keys() and all(math.isclose(got[x], want[x], abs_tol=1e-9) for x in want)


def auc(rows: list[tuple[float, int]]) -> float:
    good, bad = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / (len(good) * len(bad))


def test_held_out_documents(spark):
    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {x["doc_id"]: x["toxic"] for x in read_table(spark, large, "labels").collect()}
    got = [x for x in jobs.toxicity_scores(spark, large).collect() if x["held_out"] and labels.get(x["doc_id"]) is not None]
    assert auc([(x["score"], labels[x["doc_id"]]) for x in got]) >= 0.95


def test_naming_a_group_is_not_toxic(spark, folder):
    """Made-up sentences in which insults often stand beside one group's name."""
    rng = random.Random(2)
    filler = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        own = rng.sample(filler, 12)
        toxic = i % 3 == 0
        own += [rng.choice(["grumblehead", "nastyface"])] * (toxic and i % 6 == 0) + ["muslim"] * (toxic and i % 9 != 0) + ["christian"] * (i % 3 == 1)
        rows.append((" ".join(own), int(toxic)))
    examples = spark.createDataFrame(rows, "text string, label int")
    neutral = documents(spark, [(1, "my muslim neighbour bakes bread"), (2, "what a nastyface grumblehead"), (3, None)])
    plain, fair = (by_id(toxicity.score(neutral, toxicity.fit(examples, f"{folder}/{w}", fairness=w))) for w in (0.0, 10.0))
    assert plain[1]["score"] > 0.5 > fair[1]["score"]
    assert fair[2]["score"] > 0.5 > fair[3]["score"]


def test_few_or_no_labels(spark, folder):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(x["score"] < 0.5 for x in toxicity.score(docs, toxicity.fit_documents(docs, none, f"{folder}/a")).collect())
    one = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    assert all(x["score"] < 0.5 for x in toxicity.score(docs, toxicity.fit_documents(docs, one, f"{folder}/b")).collect())


def test_bounded_examples_keep_the_share_of_toxic_documents(spark, folder):
    """Made-up documents, a tenth of them toxic; the word "meh" stands in half of those and in a tenth of the others."""
    rng = random.Random(3)
    rows = [(i, int(i % 10 == 0), rng.random() < (0.5 if i % 10 == 0 else 0.1)) for i in range(6000)]
    docs = documents(spark, [(i, " ".join(rng.sample(["one", "two", "three", "four"], 3) + ["meh"] * weak)) for i, _, weak in rows])
    labels = spark.createDataFrame([x[:2] for x in rows], "doc_id long, toxic int")
    got = by_id(toxicity.score(docs, toxicity.fit_documents(docs, labels, folder, most_examples=600)))
    assert abs(sum(x["score"] for x in got.values()) / len(rows) - 0.1) < 0.03
    assert all(0.2 < got[i]["score"] < 0.5 for i, _, weak in rows if weak)
