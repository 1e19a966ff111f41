"""Test URL filter rules and path templates on synthetic URLs."""

from pyspark.sql import functions as F

from shopmill.llm.queries import URL_RULES
from shopmill.llm.url_filter import SPAM_WORDS, filter_urls
from tests.llm.corpora import CLASHING_COLUMNS
from tests.support import assert_same_rows, create_df, to_tuples


def pages(spark, rows):
    pages_df = create_df(spark, "page_id bigint, url string, spam boolean", rows)
    return pages_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("other")))


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/x" * 20_000
    cases = [
        (
            "https://M.Example.org/es/1?a#b",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("ftp://É.com/de/x://y", "É.com", "/de/x://y", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://com/fr/\nx#/de/", "com", "/fr/\nx", "com/fr/", "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    verdicts_df = filter_urls(
        pages(spark, [(n, case[0]) for n, case in cases_with_ids]), URL_RULES
    )
    assert_same_rows(
        verdicts_df.drop("template", "purity"),
        [(n, *case[1:]) for n, case in cases_with_ids],
    )


def test_templates_generalise_labels_to_unlabelled_pages(spark):
    labels_by_path = {
        **{f"/news/{n}.html": False for n in range(30)},
        **{f"/ads/{n}/click": True for n in range(30)},
        **{f"/tag/{name}": True for name in ("red", "green", "blue", "pink", "grey")},
        # /promo/a has too few samples to classify alone, so it is pooled with the similar /promo/b.
        **{f"/promo/a/{n}": n > 0 for n in range(4)},
        **{f"/promo/b/{n}": n > 2 for n in range(30)},
        "/help/1": True,
        "/help/2": None,
    }
    unlabelled_paths = [
        "/news/99.html",
        "/ads/99/click",
        "/tag/new",
        "/promo/a/99",
        "/help/99",
    ]
    rows = [
        (0, f"http://a.net{path}", is_spam) for path, is_spam in labels_by_path.items()
    ]
    rows += [(1, f"http://a.net{path}") for path in unlabelled_paths] + [
        (1, "http://b.net/ads/9/click")
    ]
    verdicts_df = filter_urls(pages(spark, rows), (), F.col("spam")).where(
        "page_id = 1"
    )
    assert_same_rows(
        verdicts_df.select("host", "template", "purity", "verdict"),
        [
            ("a.net", "/news/<n>.html", 1 / 32, "allow"),
            ("a.net", "/ads/<n>/click", 31 / 32, "block"),
            ("a.net", "/<alike>/*", 6 / 7, "block"),
            ("a.net", "/promo/<alike>/<n>", 31 / 36, "block"),
            ("a.net", "/help/<n>", 2 / 3, "allow"),
            ("b.net", "/*/*/*", 1 / 2, "allow"),
        ],
    )


def test_spam_words_block_templates_rather_than_individual_pages(spark):
    slugs = ["red", "green", "blue", "pink", "grey", "gold", "teal", "lime", "plum"]
    allowed_urls = [
        *(
            f"news.net/story/{slug}"
            for slug in [*slugs, "casino-opens", "poker-final", "a-bet"]
        ),
        *(f"alphabet.net/pillow/{n}" for n in range(9)),
        *(f"free-bets.com/fr/{n}" for n in range(9)),
    ]
    blocked_urls = [
        *(f"forum.net/member/{slug}-Casino" for slug in slugs),
        "forum.net/member/harmless",
        *(f"free-bets.com/en/{n}" for n in range(9)),
    ]
    rows = [(0, f"http://{url}?from=casino") for url in allowed_urls + blocked_urls]
    verdicts_df = filter_urls(
        pages(spark, [*rows, (1, None)]), URL_RULES, spam_words=SPAM_WORDS
    )
    expected = [(url, "allow") for url in [*allowed_urls, ""]]
    expected += [(url, "block") for url in blocked_urls]
    assert_same_rows(verdicts_df.select(F.concat("host", "path"), "verdict"), expected)


def test_filter_urls_handles_empty_input(spark):
    assert to_tuples(filter_urls(pages(spark, []), URL_RULES)) == []
