"""Test URL rule matching against a cross join of rules and URLs. All URLs are synthetic."""

import random

import pytest

from reelmart.llm import frames, url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", enumerate(urls))
    )


def make_pattern_rules(spark, rules):
    return url_rules.pattern_rules(
        create_df(spark, "verdict string, pattern string", rules)
    )


def test_rule_syntax_and_precedence(spark):
    block_patterns = [
        "||ads.example^",
        "/banner/*/click^",
        ".gif|",
        "track",
        "a+b(c)",
        "",
        None,
    ]
    pattern_rows = [("block", pattern) for pattern in block_patterns] + [
        ("allow", "||ads.example/ok/")
    ]
    site_rows = [
        ("allow", "Shop.example", ""),
        ("block", "shop.example", "/Cart"),
        ("block", None, "/"),
    ]
    site_rows += [("allow", "tie.example", "/"), ("block", "tie.example", "/")] * 2
    site_rules_df = url_rules.site_rules(
        create_df(spark, "verdict string, host string, path string", site_rows)
    )
    expected = {
        "https://ads.example": ("||ads.example^", "block"),
        "https://www.ADS.example:80/x": ("||ads.example^", "block"),
        "https://ads.example/ok/1": ("||ads.example/ok/", "allow"),
        "https://roads.example/": (None, "allow"),
        "https://ads.example.org/": (None, "allow"),
        "https://a.org/?to=x.ads.example/": (None, "allow"),
        "https://a.org/Banner/1/2/click?x": ("/banner/*/click^", "block"),
        "https://a.org/banner/1/clicks": (None, "allow"),
        "https://a.org/x.gif#top": (".gif|", "block"),
        "https://a.org/x.gifs": (None, "allow"),
        "https://a.org/soundtracks": ("track", "block"),
        "https://a.org/aa+b(c)": ("a+b(c)", "block"),
        "https://shop.example?track": ("shop.example", "allow"),
        "https://shop.example/Carts": ("shop.example/Cart", "block"),
        "https://shop.example/cart": ("shop.example", "allow"),
        "https://shop.examples/": (None, "allow"),
        "https://tie.example/": ("tie.example/", "block"),
        "ads.example/track": (None, "allow"),
        None: (None, "allow"),
    }
    verdicts_df = url_rules.judge_urls(
        pages(spark, expected),
        site_rules_df.unionByName(make_pattern_rules(spark, pattern_rows)),
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "rule", "verdict"),
        [(page_id, *outcome) for page_id, outcome in enumerate(expected.values())],
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 200_000])
def test_indexed_lookup_matches_cross_join(
    spark, hot_keys, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    fragments = ["a", "b", "AB", "c1", "é", ".", ".", "/", "/", "-", "?"]
    urls = ["x://" + "".join(rng.choices(fragments, k=9)) for _ in range(400)]
    pattern_bodies = (
        "".join(rng.choices([*fragments, "*", "^"], k=4)) for _ in range(150)
    )
    pattern_rows = [
        ("block", rng.choice(["", "||"]) + body + rng.choice("|a"))
        for body in pattern_bodies
    ]
    rules_df = make_pattern_rules(spark, pattern_rows)
    cross_joined_df = pages(spark, urls).select("page_id", "url").join(rules_df)
    matches_df = cross_joined_df.filter("substr(url, 5) RLIKE regex")
    expected = matches_df.groupBy("page_id").agg({"rule": "min"}).collect()
    blocked_df = url_rules.judge_urls(pages(spark, urls), rules_df).filter(
        "verdict = 'block'"
    )
    assert len(expected) > 20
    assert_rows_equal(blocked_df.select("page_id", "rule"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = make_pattern_rules(
        spark, [("block", "||www.rare.com/partial"), ("block", "nothing*whole")]
    )
    tokens_df = create_df(
        spark, "token string", zip(["www", "www", "com", "com", "rare"])
    )
    assert_rows_equal(
        url_rules.index_rules(rules_df, tokens_df).select("token"), [("rare",), ("",)]
    )
