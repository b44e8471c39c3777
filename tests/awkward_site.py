"""Synthetic test data for a small news site, covering many edge cases."""

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

from tests.helpers import write_table

DAY = 86_400
# Midnight in Oslo at the start of 1 February 2017; the log spans the daylight saving transition.
START_TIME = 1_485_903_600
LIVE_PAGE, CRAWLER = "live", "rd:crawler"
USERS = [
    CRAWLER,
    "rd:a",
    "rd_a",
    "RD:A",
    "",
    "rd:æ",
    "rd:😀",
    "rd:\uffff",
    "o'neil ${x}",
] + [f"rd:{n}" for n in range(21)]
ARTICLES = [LIVE_PAGE, "A", "a", " a", "ø", "😀", "\uffff", "#1", 'q"1'] + [
    f"d{n}" for n in range(33)
]
WORDS = "brann Trondheim Sør-Trøndelag vant E6 politi snø ØL bølge l'été i på the 3-1 2017".split()
EDGE_CASE_TITLES = [
    None,
    "",
    "i på the",
    ' Sa "nei", gikk \\ hjem ',
    "to\nlinjer\r\nog\ttab\r",
    "hardt\u00a0mellomrom 😀 cafe\u0301 ½",
    "a-" * 3000 + "slutt",
    "brann i Trondheim",
    "brann i Trondheim",
]
EXTRA_FIELDS = [
    ("body", ["x"]),
    ("Title", "no"),
    ("title", None),
    ("title", 7),
    ("createtime", "2016"),
]
# The lines and files below are intentionally malformed.
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    '{"eventId": 1, "userId": "rd:a", "ti',
    '{"eventId": 1, "userId": "rd:a", "time": 5} and more',
    '{"eventId": "1", "userId": "rd:a", "time": 5}',
    '{"eventId": 1.0, "userId": "rd:a", "time": 5}',
    '{"eventId": 9223372036854775808, "userId": "rd:a", "time": 5}',
    '{"eventId": 1, "userId": null, "time": 5}',
    '{"eventId": 1, "userId": "rd:a", "time": 1491000000000}',
    '{"eventId": 1, "userId": "rd:a", "time": -1}',
    '{"eventId": 1, "userId": "rd:a", "time": 5, "activeTime": "7"}',
]
MALFORMED_FILES = [
    "",
    "[]",
    '{"fields": [{"field": "id", "va',
    '{"status": 404}',
    '{"fields": [1]}',
]


def write_site(output_dir: Path, empty: bool = False) -> str:
    """Write all site tables, without rows if ``empty`` is set, and return their directory."""
    rng = random.Random(7)
    views = _generate_page_views(rng)
    metadata = _generate_article_meta(rng)
    tables = {
        "page_views": views,
        "article_meta": metadata,
        "event_lines": _generate_event_lines(rng, views),
        "article_files": _generate_article_files(rng, metadata),
        "stop_words": [
            ("i", "no"),
            ("på", "no"),
            ("i", "en"),
            ("the", "en"),
            ("it's", "en"),
        ],
        "article_ratings": _generate_ratings(rng),
        "served_lists": _generate_served_lists(rng, views),
        "user_factors": _factors(rng, [*USERS[:-4], "rd:gone"]),
        "article_factors": _factors(rng, [*ARTICLES[:-5], "gone"]),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, [] if empty else rows)
    return str(output_dir)


def _generate_headline(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(1, 6))) + rng.choice(
        ["", "!", "."]
    )


def _generate_page_views(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(-50, 5000), 700):
        user = CRAWLER if rng.random() < 1 / 3 else rng.choice(USERS)
        is_live = rng.random() < 1 / 3
        article = LIVE_PAGE if is_live else rng.choice([*ARTICLES, None, None, ""])
        # Use few distinct timestamps, on both sides of midnight, so that many events tie.
        event_time = (
            START_TIME
            + rng.randrange(0, 59, 2) * DAY
            + rng.choice([-3601, -3600, -1, 0])
        )
        arrival_time = datetime.fromtimestamp(
            event_time + rng.choice([0, 3600, 3600, 5 * DAY]), UTC
        )
        active_time = rng.choice([None, 0.0, 5.0, 5.0, 9e4, math.nan, math.inf])
        title = rng.choice([None, _generate_headline(rng)])
        url = f"https://news.example/{event_id}"
        log_file = f"{arrival_time:%Y%m%d}"
        rows.append(
            (
                event_id,
                user,
                article,
                event_time,
                title,
                url,
                active_time,
                None,
                "",
                log_file,
            )
        )
    end_time = START_TIME + 58 * DAY
    rows.append(
        (6000, "rd:new", "fresh", end_time, None, None, None, None, None, "20170331")
    )
    rows.append(
        (6001, "rd:idle", None, START_TIME, None, None, None, None, None, "20170201")
    )
    rows.append(
        (6002, "rd:idle", "a", end_time, None, None, None, None, None, "20170331")
    )
    # Duplicate one event enough times that the 80/20 split boundary falls among its copies.
    live_views = sorted(
        (row for row in rows if row[2] == LIVE_PAGE), key=lambda row: row[3]
    )
    return rows + rng.sample(rows, 20) + [live_views[len(live_views) * 4 // 5]] * 250


def _generate_article_meta(rng: random.Random) -> list[tuple]:
    titles = EDGE_CASE_TITLES + [_generate_headline(rng) for _ in ARTICLES]
    keywords = [None, "", "Brann, Politi", "snø,,snø, ", "2017,Sør-Trøndelag"]
    rows = [
        (
            article,
            rng.choice(keywords),
            title,
            rng.choice([None, "", "2017-01", "2017-02"]),
        )
        for article, title in zip([*ARTICLES[1:-3], LIVE_PAGE, "unread"], titles)
    ]
    revisions = [(row[0], None, _generate_headline(rng), row[3]) for row in rows[12:18]]
    return (
        rows
        + revisions
        + rows[:2]
        + [(None, "x", "y", "z"), ("", "x", "y", "z"), (None,) * 4]
    )


def _generate_event_lines(rng: random.Random, views: list[tuple]) -> list[tuple]:
    field_names = "eventId userId documentId time title url activeTime category publishtime".split()
    rows = []
    for day in range(3):
        lines = list(MALFORMED_LINES[day::3])
        for view in rng.choices(views[:60], k=50):
            event = dict(zip(field_names, view), activeTime=rng.choice([None, 5, 2.5]))
            event["eventId"] += rng.choice([0, 10_000])
            if day == 1:
                event.pop("category")
            if day == 2:
                event.update(
                    {"deviceType": "", "Title": None, "a.b": {"x": [1]}, "title": 12}
                )
            lines.append(" " * day + json.dumps(event, ensure_ascii=day == 1))
        rng.shuffle(lines)
        rows += [
            (f"2017040{day + 1}.jsonl", n, line)
            for n, line in enumerate(lines, start=1)
        ]
    return rows


def _generate_article_files(rng: random.Random, metadata: list[tuple]) -> list[tuple]:
    new_records = [
        (f"new{n % 5}", "brann", _generate_headline(rng), "2017-04") for n in range(7)
    ]
    files = [*MALFORMED_FILES, '{"fields": []}']
    for record in metadata[4:] + new_records:
        pairs = list(zip(["id", "keywords", "title", "createtime"], record))
        pairs += rng.sample(EXTRA_FIELDS, rng.randint(0, 2))
        fields = [{"field": field, "value": value} for field, value in pairs]
        files.append(json.dumps({"fields": fields}, indent=rng.choice([None, 2])))
    return [(f"{n}.json", text) for n, text in enumerate(files)]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    biases = {key: rng.choice([-1, 0, 1]) for key in [*USERS, *ARTICLES, None]}
    rows = []
    for _ in range(600):
        user = rng.choice(USERS)
        article = rng.choice([*ARTICLES, None, *[LIVE_PAGE] * 15])
        rating = rng.choice([None, 0.0, *[3.0 + biases[user] + biases[article]] * 8])
        rows.append((user, article, rating, START_TIME + rng.randrange(58 * DAY)))
    return rows + rows[:10]


def _generate_served_lists(rng: random.Random, views: list[tuple]) -> list[tuple]:
    rows = []
    for user in [*USERS[:12], "rd:absent"]:
        visits = [
            view for view in views if view[1] == user and view[2] is not None
        ] or views[-1:]
        for recommender in ("editorial", "trending"):
            for slot in rng.sample(range(-2, 12), 6):
                visit = rng.choice(visits)
                article = rng.choice([visit[2], visit[2], rng.choice(ARTICLES)])
                score = rng.choice([None, math.nan, 0.5, 0.5, 0.9, -1.0])
                served_time = visit[3] - rng.choice([-1, 0, 1, DAY, DAY + 1])
                rows.append((user, recommender, slot, article, score, served_time))
    return rows + rows[:7]


def _factors(rng: random.Random, ids: list[str]) -> list[tuple]:
    vectors = [[round(rng.gauss(0, 0.12), 2) for _ in range(40)] for _ in ids]
    vectors[2], vectors[4] = [0.0] * 40, vectors[3]
    vectors[5] = [0.1] * 10 + [0.0] * 30
    return [(key, vector, rng.gauss(0, 0.1)) for key, vector in zip(ids, vectors)]
