"""Generate small raw tables dominated by edge-case values. All data is synthetic."""

import json
import random
from pathlib import Path

from tests.support import make_date, make_timestamp, request_url, write_raw_tables

VALID_IDS = [f"tt{number}" for number in range(1, 41)] + ["tt0000001"]
IDS = VALID_IDS + [
    None,
    "",
    "\\N",
    " tt1",
    "tt2\N{NO-BREAK SPACE}",
    "TT3",
    "nm4",
    "tt",
    "tt٣",
]
NAMES = [
    "One",
    " Two ",
    "NA",
    '"Lone',
    'a "b", c',
    "back\\",
    "#1",
    "映画",
    "",
    "\\N",
    None,
]
TYPES = ["movie", "movie", "short", "Movie", "", "\\N", None]
YEARS = [
    "1994",
    "1999",
    "2000",
    "2005.0",
    " 2010",
    "-5",
    "1e3",
    "1999.5",
    "NaN",
    "\\N",
    None,
]
RUNTIMES = [
    "0",
    "60",
    "61",
    "90",
    "90",
    "90",
    "90.0",
    "9999",
    "10000",
    "-5",
    "12.5",
    "1d",
    "",
]
RATINGS = [
    "7.1",
    "7.2",
    "7.3",
    "8",
    "8.25",
    "+9.",
    "10.0",
    ".5",
    "7,5",
    "inf",
    "\\N",
    None,
]
VOTES = [
    "0",
    "10",
    "999",
    "1000",
    "1e3",
    "1001",
    "5000",
    "500001",
    "1000000000",
    "-1",
    "1.2K",
    "",
]
GENRES = [
    "Drama",
    "Drama,Crime",
    "Drama, Drama,",
    "Crime,Drama,Comedy",
    "drama,\N{EM SPACE}Comedy",
    "Épopée,War,Sci Fi",
    "Unknown",
    "Unknown,War",
    " , ",
    "\\N",
    None,
]
# Deliberately invalid API responses.
BAD_PAYLOADS = [
    None,
    "<html>busy</html>",
    '{"data": {"search": {"edges": [',
    "[]",
    '{"errors": [{"message": "", "extensions": {"code": 0}}], "data": null}',
    '{"data": {"edges": {"not": "an array"}}}',
    '{"data": {"edges": []}}',
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    choice = random.Random(seed).choice

    def make_basics_fields(ids: list) -> list:
        pools = (
            ids,
            TYPES,
            NAMES,
            NAMES,
            ["0", "1", "x"],
            YEARS,
            YEARS,
            RUNTIMES,
            GENRES,
        )
        return [choice(pool) for pool in pools]

    def make_tsv_line(ids: list) -> str:
        return "\t".join(field or "" for field in make_basics_fields(ids)) + choice(
            ["", "", "\r"]
        )

    def make_list_row(crawl_id: int, line_no: int) -> tuple:
        ranks = [str(line_no), str(line_no), "7", "7.0", "#2", None]
        names = [*NAMES, "two\nlines", "two\r\nlines"]
        pools = (
            ranks,
            IDS,
            names,
            TYPES,
            YEARS,
            RUNTIMES,
            GENRES,
            RATINGS,
            VOTES,
            NAMES,
        )
        return crawl_id, line_no, *(choice(pool) for pool in pools)

    def make_edge(page_no: int) -> object:
        title = {
            "related": choice([None, None, {"z": choice(IDS), "a": [choice(IDS)]}]),
            "id": choice(IDS),
            "titleText": choice([{"text": choice(NAMES)}, "bare", {"text": 5}]),
            "releaseYear": {"year": choice([1994, 2001, 1994.0, "1994", True, None])},
            "runtime": {"seconds": choice([150, 210, 5400, 5400.5, "60", False])},
            "ratingsSummary": {
                "aggregateRating": choice([9, 7.1, "8"]),
                "voteCount": choice([5, 2000, 2.0]),
            },
            "titleGenres": {
                "genres": [{"genre": {"text": choice(GENRES)}}, 7, {"genre": {}}] * 2
            },
        }
        cursor = {"cursor": choice([f"c{page_no}", f"c{page_no}", 3])}
        return choice(
            [
                cursor | {"node": {"title": title}},
                {"node": title},
                cursor | title,
                "text",
            ]
        )

    def make_api_page(crawl_id: int, page_no: int) -> tuple:
        page_info = {
            "endCursor": choice([f"c{page_no}"] * 6 + ["", None]),
            "hasNextPage": choice([True] * 8 + [None, "false", False]),
        }
        connection = {
            "edges": [make_edge(page_no) for _ in range(6)],
            "pageInfo": page_info,
        }
        data = choice(
            [{"search": connection}, {"decoy": {"edges": []}, "lists": [0, connection]}]
        )
        valid_payload = json.dumps({"data": data}, indent=choice([None, 1]))
        payload = choice([valid_payload] * 9 + [choice(BAD_PAYLOADS)])
        after_cursor = (
            None if page_no == 1 else f"c{page_no - choice([1, 1, 1, 1, 2, -1])}"
        )
        url = choice([request_url(after_cursor)] * 9 + [None])
        return crawl_id, page_no, make_timestamp(choice(range(12)) / 2), url, payload

    def make_crawl_run(crawl_id: int) -> dict:
        return {
            "crawl_id": crawl_id,
            "search_id": choice([1, 1, 1, 1, 2, None]),
            "started_at": make_timestamp(choice(range(0, 60, 6))),
            "start_url": choice([None, "", "no url", request_url("a&b")]),
            "locale": choice([None, "", "en-US"]),
            "row_limit": choice([None, 100, 100, 7, 3, 0, -1]),
        }

    def make_rating_update(update_id: int) -> tuple:
        values = choice(["tt1", choice(IDS), choice([*IDS, "tt77"])]), choice(
            RATINGS[:2] * 9 + RATINGS
        )
        timestamps = make_timestamp(choice(range(60))), make_timestamp(
            choice(range(99))
        )
        return update_id, *values, choice(VOTES[2:5] * 5 + VOTES), *timestamps

    lines = [
        (line_no, make_date(choice([1, 8, 15])), make_tsv_line(IDS + ["tt50"]))
        for line_no in range(40)
    ]
    lines += [
        (40, make_date(20), make_tsv_line(["tt60"])),
        (41, make_date(21), make_tsv_line(["tt60"])),
    ]
    lines += [
        (42, make_date(21), make_tsv_line(["tt61"])),
        (43, make_date(22), make_tsv_line(["tt61"])),
    ]
    malformed_lines = [None, "", "\r", "tconst\tother", "tt1\tcut", "\t" * 9]
    lines += [(50 + i, make_date(25), text) for i, text in enumerate(malformed_lines)]
    row_counts = {
        1: 150,
        2: 60,
        3: 30,
        4: 8,
        5: 4,
        6: 2,
        7: 1,
        8: 1,
        9: 3,
        10: 4,
        30: 5,
    }
    rows = [
        make_list_row(crawl_id, line_no)
        for crawl_id, count in row_counts.items()
        for line_no in range(count)
    ]
    page_counts = {crawl_id: choice([1, 1, 2, 3, 12]) for crawl_id in range(11, 31)}
    pages = [
        make_api_page(crawl_id, i + 1)
        for crawl_id, count in page_counts.items()
        for i in range(count)
    ]
    updates = [make_rating_update(update_id) for update_id in range(300)]
    rated_ids = [*IDS[8:], "tt9", "tt9", "tt9", "tt50", "tt60"]
    return write_raw_tables(
        folder,
        title_basics=[(999 - 3 * i, *make_basics_fields(IDS)) for i in range(200)],
        title_ratings=[
            (-i, choice(rated_ids), choice(RATINGS), choice(VOTES)) for i in range(150)
        ],
        basics_lines=lines + lines[::5],
        rating_updates=updates + updates[::7],
        crawl_runs=[make_crawl_run(crawl_id) for crawl_id in range(1, 29)],
        api_pages=pages + pages[::6],
        list_rows=rows + rows[::9],
    )
