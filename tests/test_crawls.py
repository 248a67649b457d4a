"""Tests for page parsing and crawls, using synthetic and often deliberately malformed inputs."""

import json
import random
from urllib.parse import parse_qsl, urlencode

from reelmart.crawls import chain, collect, pages
from reelmart.crawls.requests import build_next_requests, parse_request_urls
from tests.support import (
    assert_rows_equal,
    create_df,
    make_timestamp,
    create_raw_df,
    make_search_response,
)


def create_api_pages_df(spark, *payloads):
    texts = (json.dumps(item) if isinstance(item, dict) else item for item in payloads)
    rows = [
        (1, page_no, make_timestamp(page_no), None, text)
        for page_no, text in enumerate(texts, start=1)
    ]
    return create_raw_df(spark, "api_pages", rows + rows[:1])


def test_classifies_invalid_responses(spark):
    unreadable = [
        None,
        "",
        "[]",
        '{"data":{}} x',
        '{"data":NaN}',
        "{'data':{}}",
        '{"a":"\t"}',
    ]
    readable = [
        '{"data":[]}',
        '{"data":{"edges":{}},"edges":[]}',
        '{"data":{"edges":[]}}',
    ]
    connections = (
        pages.extract_page_connections(
            create_api_pages_df(spark, *unreadable, *readable)
        )
        .orderBy("page_no")
        .collect()
    )
    expected = ["unreadable"] * len(unreadable) + ["no_data", "no_connection", "found"]
    assert [row.status for row in connections] == expected


def test_connection_search_prefers_parents_and_later_siblings(spark):
    connection = {"edges": [1, 2]}
    nested_payload = '{"data":' + '{"a":' * 300 + '{"edges":[]}' + "}" * 301
    payloads = [
        {"data": {"z": connection, "a": [connection, {"list": connection}, 0]}},
        {"data": {"outer": {"edges": [], "inner": connection}}},
        nested_payload,
    ]
    connections_df = pages.extract_page_connections(
        create_api_pages_df(spark, *payloads)
    ).select("connection_path", "edge_count")
    assert_rows_equal(
        connections_df,
        [("data.a[1].list", 2), ("data.outer", 0), ("data" + ".a" * 300, 0)],
    )


def test_explodes_page_edges_into_items(spark):
    genres = [
        {"genre": {"text": "Drama"}},
        7,
        {"genre": {"text": ""}},
        {"genre": {"text": "War"}},
    ]
    title = {
        "id": "tt1",
        "runtime": {"seconds": 150},
        "titleGenres": {"genres": genres},
    }
    edges = [
        {"cursor": "c1", "node": {"title": title}},
        {"cursor": 2, "node": {"id": "bad", "z": {"ref": "tt2"}, "a": "tt9"}},
        "not an object",
        {"cursor": "c4", "id": "tt1"},
        {"cursor": "c5", "id": "tt5", "node": {}},
    ]
    payload = {
        "data": {"edges": edges, "pageInfo": {"endCursor": "", "hasNextPage": "true"}}
    }
    items_df = pages.explode_page_items(
        pages.deduplicate_pages(pages.parse_pages(create_api_pages_df(spark, payload)))
    )
    assert_rows_equal(
        items_df.select(
            "edge_no", "tconst", "runtime_minutes", "genres", "item_cursor"
        ),
        [
            (0, "tt1", 2, "Drama,,War", "c1"),
            (1, "tt2", None, "", ""),
            (3, "tt1", None, "", "c4"),
        ],
    )
    assert_rows_equal(
        items_df.select("end_cursor", "has_next_page").distinct(), [("c4", None)]
    )


def test_numeric_fields_require_matching_json_type(spark):
    cases = {
        "7": (7, 7.0),
        "7.0": (None, 7.0),
        "1e2": (None, 100.0),
        str(2**63): (None, 2.0**63),
        **dict.fromkeys(
            ['"7"', "true", "null", "[7]", "1e999", "9" * 400, "9" * 5000], (None, None)
        ),
    }
    node_template = '{"ratingsSummary": {"voteCount": @, "aggregateRating": @}}'
    nodes_df = create_df(
        spark,
        "case string, node string",
        [(x, node_template.replace("@", x)) for x in cases],
    )
    fields_df = pages.extract_title_fields(nodes_df, "node").select(
        "case", "num_votes", "average_rating"
    )
    assert_rows_equal(fields_df, [(case, *values) for case, values in cases.items()])


def test_unpaired_surrogate_does_not_fail_job(spark):
    nodes_df = create_df(
        spark, "node string", [('{"titleText": {"text": "a\\ud800"}}',), ("broken",)]
    )
    titles_df = pages.extract_title_fields(nodes_df, "node").select("tconst", "title")
    assert_rows_equal(titles_df, [("", "a\N{REPLACEMENT CHARACTER}"), ("", "")])


def test_title_ids_match_full_string_values_in_document_order(spark):
    payload = '{"z": ["tt2", {"tt3": "\\u0074t4"}], "b": ["tt5\\n", " tt6", "see tt7"], "a": "tt2"}'
    matches_df = pages.page_title_ids(
        create_api_pages_df(spark, payload, '["tt8"]')
    ).select("hit_no", "tconst")
    assert_rows_equal(matches_df, [(1, "tt2"), (2, "tt4"), (3, "tt2")])


def test_first_value_skips_only_nulls_and_empty_strings(spark):
    payloads = [
        {
            "errors": [{"message": "", "code": None, "more": {"code": False}}],
            "message": "later",
        },
        {"message": {"code": "inside"}},
        '{"c\\u006fde": "escaped key"}',
        {"Message": "wrong case", "note": "code"},
    ]
    assert_rows_equal(
        pages.page_first_value(create_api_pages_df(spark, *payloads)).drop("crawl_id"),
        [
            (1, "errors[0].more.code", "boolean", None),
            (2, "message", "object", None),
            (3, "code", "string", "escaped key"),
        ],
    )


def test_key_paths_traverse_first_three_array_elements_and_count_each_item_once(spark):
    node = {
        "id": "tt1",
        "a.b": None,
        "a": {"b": 1},
        "list": [[{"x": 1}], 0, {"y": 1}, {"z": 1}],
    }
    paths_df = pages.page_key_paths(
        create_api_pages_df(
            spark, {"data": {"edges": [node]}}, make_search_response(["tt2"])
        )
    )
    single_occurrence_rows = [
        (path, 1, make_timestamp(1), make_timestamp(1))
        for path in ("a", "a.b", "list", "list[0][0].x", "list[2].y")
    ]
    assert_rows_equal(
        paths_df,
        [("id", 2, make_timestamp(1), make_timestamp(2)), *single_occurrence_rows],
    )


def test_parses_and_validates_request_urls(spark):
    unencoded_query = 'extensions={"persistedQuery":{"sha256Hash":"100%"}}'
    unencoded_query += "&operationName=&operationName=A+B"
    urls = [
        "http://a.example/x#?variables=1",
        f"https://a.example?{unencoded_query}",
        "HTTP://a.example",
    ]
    urls += ["https://a.example/?variables=[]", "https://a.example/?extensions={", None]
    assert_rows_equal(
        parse_request_urls(create_df(spark, "url string", zip(urls)), "url"),
        [
            (True, "http://a.example/x", "AdvancedTitleSearch", "{}", "default"),
            (True, "https://a.example", "A B", "{}", "100%"),
            *[(False, None, None, None, None)] * 4,
        ],
    )


def test_next_requests_preserve_search_variables_and_advance_cursor(spark):
    variables = {
        "term": "é & 1+1",
        "after": "old",
        "first": 5,
        "range": {"min": 7.5, "in": [None]},
    }
    start_url = "http://a.example/x?" + urlencode(
        {"variables": json.dumps(variables | {"unset": None})}
    )
    settings = [
        {"crawl_id": 1, "start_url": start_url, "page_size": 20},
        {"crawl_id": 2, "locale": "en-US", "min_rating": 6.5},
        {"crawl_id": 3, "start_url": "no url"},
    ]
    schema = "crawl_id bigint, next_page_no bigint, after_cursor string"
    resume_points_df = create_df(
        spark, schema, [(crawl_id, 4, 'c="') for crawl_id in (1, 2, 3)]
    )
    requests = sorted(
        build_next_requests(
            resume_points_df, create_raw_df(spark, "crawl_runs", settings)
        ).collect()
    )
    assert requests[0].request_url.startswith("http://a.example/x?") and requests[
        2
    ] == (3, 4, None)

    params_from_url, params_from_settings = (
        dict(parse_qsl(row.request_url.partition("?")[2])) for row in requests[:2]
    )
    assert json.loads(params_from_url["variables"]) == variables | {
        "unset": None,
        "first": 20,
        "after": 'c="',
    }
    assert (
        json.loads(params_from_settings["extensions"])["persistedQuery"]["sha256Hash"]
        == "default"
    )
    assert json.loads(params_from_settings["variables"]) == {
        "first": 50,
        "after": 'c="',
        "locale": "en-US",
        "sortBy": "POPULARITY",
        "sortOrder": "ASC",
        "userRatingsConstraint": {"aggregateRatingRange": {"min": 6.5, "max": 10}},
    }


def test_next_requests_preserve_variables_verbatim_at_any_depth(spark):
    nested_member = '"a":' + '[{"after":' * 750 + '"},\\""' + "}]" * 750
    preserved_by_input = {
        " { } ": "",
        '{"\\u0061fter":[1,2],' + nested_member + ',"first":1}': nested_member + ",",
        '{"n": 1.50e400,"first:":{}}': '"n": 1.50e400,"first:":{},',
    }
    settings = [
        {
            "crawl_id": n,
            "start_url": "http://a.example/?" + urlencode({"variables": variables}),
        }
        for n, variables in enumerate(preserved_by_input)
    ]
    schema = "crawl_id bigint, next_page_no bigint, after_cursor string"
    resume_points_df = create_df(
        spark, schema, [(n, 2, "c") for n in range(len(preserved_by_input))]
    )
    requests = sorted(
        build_next_requests(
            resume_points_df, create_raw_df(spark, "crawl_runs", settings)
        ).collect()
    )
    actual = [
        dict(parse_qsl(row.request_url.partition("?")[2]))["variables"]
        for row in requests
    ]
    assert actual == [
        "{" + preserved + '"first":50,"after":"c"}'
        for preserved in preserved_by_input.values()
    ]


def test_crawl_stop_conditions(spark):
    first_page = make_search_response(["tt1", "tt2"])
    later_page = make_search_response(["tt8", "tt9"])
    crawls = {
        1: (None, [first_page, make_search_response([]), later_page]),
        2: (
            None,
            [
                first_page,
                make_search_response(["tt3"], cursor=None, more=False),
                later_page,
            ],
        ),
        3: (None, [first_page, make_search_response(["tt3"], more=False), later_page]),
        4: (
            3,
            [
                first_page,
                make_search_response(["tt2", "tt3", "tt4"], cursor=None),
                later_page,
            ],
        ),
        5: (
            9,
            [
                first_page,
                make_search_response(["tt1"], more=None),
                make_search_response(["tt3"], cursor="end"),
            ],
        ),
        6: (0, [first_page]),
    }
    rows = [
        (crawl_id, 2 * index + 1, make_timestamp(0), None, payload)
        for crawl_id, (_, payloads) in crawls.items()
        for index, payload in enumerate(payloads)
    ]
    settings = [
        {"crawl_id": crawl_id, "row_limit": limit}
        for crawl_id, (limit, _) in crawls.items()
    ]
    runs_df = create_raw_df(spark, "crawl_runs", settings[1:])
    parsed_df = collect.parse_pages_for_storage(
        create_raw_df(spark, "api_pages", rows + rows)
    )
    bounds_df = collect.get_crawl_bounds(parsed_df, runs_df)
    assert_rows_equal(
        collect.audit_crawls(
            parsed_df, bounds_df, collect.build_ranked_lists(parsed_df, bounds_df)
        ),
        [
            (1, 1000, 3, 2, 2, "no_rows"),
            (2, 1000, 3, 2, 3, "no_cursor"),
            (3, 1000, 3, 2, 3, "last_page"),
            (4, 3, 3, 2, 3, "limit"),
            (5, 9, 3, 3, 3, "unfinished"),
            (6, 0, 1, 0, 0, "limit"),
        ],
    )
    defaults = (False, 50, "zh-TW", "POPULARITY", "ASC", 8.0, 10.0)
    assert_rows_equal(
        collect.get_resume_points(parsed_df, runs_df), [(5, 6, "end", 6, *defaults)]
    )


def test_chain_depths_match_breadth_first_search(spark, hot_keys):
    choice = random.Random(3).choice
    links, expected = [], []
    for crawl_id in range(30):
        cursors = [f"c{n}" for n in range(choice([3, 8, 15]))]
        crawl_links = []
        for page_no in range(1, 25):
            request_cursor = choice([None, *cursors])
            is_start = request_cursor is None and choice([True, True, False])
            crawl_links.append(
                (crawl_id, page_no, request_cursor, is_start, choice([None, *cursors]))
            )
        depths, depth = {}, 1
        frontier = [link for link in crawl_links if link[3]]
        while frontier:
            depths |= {link[1]: depth for link in frontier}
            end_cursors = {link[4] for link in frontier} - {None}
            frontier = [
                link
                for link in crawl_links
                if link[2] in end_cursors and link[1] not in depths
            ]
            depth += 1
        links += crawl_links
        expected += [
            (crawl_id, n, depths.get(n), depths.get(n) == n) for n in range(1, 25)
        ]
    schema = (
        "crawl_id bigint, page_no bigint, asks string, is_start boolean, gives string"
    )
    assert_rows_equal(chain.chain_depths(create_df(spark, schema, links)), expected)
