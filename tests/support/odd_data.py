"""Generate a small dataset of edge-case rows.

All posts, names, links and malformed lines are synthetic. Every table is skewed, with one key
accounting for about a third of the rows.
"""

import json
from pathlib import Path
from random import Random

from tests.support.tables import to_utc_datetime, write_dataset
from tickertalk.sources import tables

# 2025-03-17 12:00:00 UTC.
START_EPOCH_SECONDS = 1_742_212_800

TEXT_FRAGMENTS = [
    *"/u/ann /u/Ann u/bob /u/jo-ann /u/josé /u/u/u/x /u/ /U/caps /u/市场 /u/\U00020000 /u/Ａ".split(),
    *"/r/stocks /r/Stocks /r/options /r/wallstreetbets r/bare /r/İz /r/ΟΔΟΣ".split(),
    *"https://x.test/r/stocks/u/bob (https://X.test./a?b=1). http://www.y.test:80/#top HTTP://no.test".split(),
    *"https://... https://_hidden [https://x.test](https://x.test) http://".split(),
    *"GME $GME GME,GME gme GME_1 FBX FB AMC TSLA's AAPL aapl MSFT AMZN NFLX \U0001d400GME GME\U0001d400 🚀GME".split(),
    *"$NVDA nvda NVDA_x Elon's ELON éElon \U00020000Elon Elon\u0301 elongated".split(),
    *"$ZZ $ZZ a$QQ $TOOLONG $$AB $AB$CD $Ab BRK.B BRKxB BRK P/E p/e (t+2) a(t+2) 🚀🚀 \\E a.a.a".split(),
    *"share shares Shares SHARES Share's boss bosses class s it's the The and 2024 12's ٣٤ ½ x' a's's".split(),
    *"İSTANBUL ΟΔΟΣ Straße cafe\u0301 café CAFÉ don't ’ #posts".split(),
    *[
        "short squeeze",
        "Short Squeezes",
        "short 2024 squeeze",
        "go go",
        "cash flow",
        "cash  flow",
        "No data",
    ]
    * 3,
]
SEPARATORS = [" ", " ", " ", " ", "\n", ", ", "\t", "\u00a0", "\r\n"]
BLANK_TEXTS = [None, "", " ", "\t\n", "\u00a0\u2003\u0085", "\u200b", "\x1f"]
BOT_NOTICE = (
    "I am a bot, see /r/rules and /u/keeper at https://rules.test/bot about GME"
)
COMMUNITIES = ["wallstreetbets"] * 4 + [
    "WallStreetBets",
    "stocks",
    "Stocks",
    "options",
    "rules",
    "İz",
    "",
]
EDGE_CASE_EPOCH_SECONDS = [
    None,
    0,
    -1,
    -7_200,
    1_546_300_800,
    253_402_300_799,
    253_402_300_800,
    START_EPOCH_SECONDS * 1_000,
]

MALFORMED_LINES = [
    *[
        None,
        "",
        " \t\r",
        "\u00a0",
        "\x1f",
        "{bad",
        '{"text": "cut',
        "{'text': 'single'}",
        '{"text": "a",}',
    ],
    *[
        '{"text": "a"}{"text": "b"}',
        '{"text": "a"},{"text": "b"}',
        '{"text": "a"} x',
        '{"text": "a"}]',
        "1,2",
        "],[",
    ],
    *[
        '{"created_utc": NaN}',
        '{"x": Infinity}',
        '{"created_utc": 01}',
        '{"created_utc": +1}',
        '{"created_utc": 1.}',
    ],
    *[
        '{"text": "raw\ttab"}',
        '{"text": "\\x41"}',
        '{"x": ["\\q"]}',
        "{text: 1}",
        '{"a": 1 /* c */}',
        "\ufeff{}",
    ],
    *[
        "\u00a0{}",
        "null",
        "42",
        '"ping"',
        "true",
        "[]",
        '[{"text": "a"}]',
        "nul",
        '{"a": 1}\x00',
    ],
    *[
        '{"created_utc": "1742212800"}',
        '{"created_utc": ""}',
        '{"created_utc": "NaN"}',
        '{"created_utc": true}',
    ],
    *[
        '{"created_utc": [1]}',
        '{"created_utc": {"a": 1, "a": 2}}',
        '{"created_utc": 5, "created_utc": "5"}',
    ],
]
EDGE_CASE_LINES = [
    *[
        "{}",
        " {} \r",
        '{"created_utc": null}',
        '{"Text": "wrong case", "CREATED_UTC": "x"}',
        '{"unreadable": 1}',
    ],
    *[
        '{"created_utc": "5", "created_utc": 5.9}',
        '{"text": "first", "text": "last"}',
        '{"text": "x", "text": null}',
    ],
    *[
        '{"title": 7051, "text": true}',
        '{"title": -2.5, "text": [1,{"b":"c"}]}',
        '{"\\u0074ext": "\\ud83d\\ude80\\n"}',
    ],
    *[
        f'{{"created_utc": {number}}}'
        for number in ("1.7422128E9", "-0.5", "-1", "1e400", "1742212800000", "9" * 45)
    ],
    *[
        '{"created_utc": 253402300799.9}',
        '{"created_utc": 253402300800}',
        '{"x": {"text": "inner", "k": 1, "k": 2}}',
    ],
]
WATCH_LIST = [
    *[
        (term, "ticker")
        for term in ("GME", "GME", "gme", "AMC", "FB", "BRK", "BRK.B", "ZZ")
    ],
    *[(term, "ticker") for term in ("$GME", "🚀", "NONE", "", None)],
    *[
        (term, "keyword")
        for term in (
            "Cash Flow",
            "cash",
            "P/E",
            "(t+2)",
            "café",
            "🚀",
            "🚀🚀",
            "\\E",
            "a.a",
            "go go",
        )
    ],
    *[
        (term, "keyword")
        for term in ("ΟΔΟΣ", "İstanbul", "AB", " ", ", ", "\n", "", "Elon")
    ],
    ("TSLA", None),
    ("AAPL", "Ticker"),
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    posts = _generate_raw_posts(rng)
    lines = [
        *MALFORMED_LINES,
        *EDGE_CASE_LINES,
        *(_generate_json_line(rng) for _ in range(40)),
    ]
    rng.shuffle(lines)
    labels = ["positive", "negative", "neutral", "unsure", "Positive", None]
    rows_by_table = {
        tables.RAW_POSTS: posts,
        tables.SUBMISSIONS: _generate_submissions(rng),
        tables.WIRE_LINES: [
            (i << 33, i % 3, to_utc_datetime(START_EPOCH_SECONDS + i), line)
            for i, line in enumerate(lines + lines[:9])
        ],
        tables.WIRE_CHUNKS: _generate_chunks(
            rng, [line for line in lines if line is not None]
        ),
        tables.STORED_METRICS: [
            (
                i * i - 9,
                *(rng.choice([None, 0, 1, 7, -2]) for _ in range(6)),
                _text(rng) if i > 2 else None,
            )
            for i in range(60)
        ],
        tables.SENTIMENT_LABELS: [
            (rng.choice(posts)[0], None, rng.choice(labels)) for _ in range(400)
        ]
        + [(-1, "nobody", "positive")],
        tables.WATCH_TERMS: [(i, *entry) for i, entry in enumerate(WATCH_LIST)],
        tables.STOP_WORDS: [
            (word,) for word in ("the", "and", "a", "it", "at", "no", "i", "am")
        ],
    }
    for table_rows in rows_by_table.values():
        rng.shuffle(table_rows)
    return write_dataset(data_dir, rows_by_table)


def _text(rng: Random) -> str | None:
    draw = rng.random()
    if draw < 0.15:
        return rng.choice(BLANK_TEXTS)
    if draw < 0.4:
        return BOT_NOTICE
    user_id = rng.randrange(60)
    fragments = (
        rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))
        if draw < 0.9
        else [f"/u/c{user_id}", f"/u/c{user_id + 1}"]
    )
    return "".join(fragment + rng.choice(SEPARATORS) for fragment in fragments)[
        : -rng.randint(1, 2)
    ]


def _generate_raw_posts(rng: Random) -> list[tuple]:
    rows = []
    now = float(START_EPOCH_SECONDS)
    batch = -2
    for i in range(360):
        if not 120 <= i < 240:
            now += rng.choice([0, 0, 0.25, 1, 600, 900, 1_800, 1_801, 3_600, 3_600.5])
            batch += rng.choice([0, 0, 0, 1, 5])
        created_utc = int(now) - rng.choice([0, 0, 0, 0, 1, 30, 600, 4_200, 90_000])
        if i % 12 == 5:
            created_utc = EDGE_CASE_EPOCH_SECONDS[
                i // 12 % len(EDGE_CASE_EPOCH_SECONDS)
            ]
        if i == 300:
            created_utc += 7_200
        date = None
        if created_utc is not None and 0 <= created_utc < 2**31 and i % 29:
            date = to_utc_datetime(
                created_utc - (18_000 if i % 31 == 0 else 0)
            ).strftime("%Y-%m-%d %H:%M:%S")
        post_id = rng.choice(
            ["pinned", "pinned", "Pinned", None, f"p{i}", f"p{i // 2}", f"p{i} "]
        )
        community = rng.choice([*COMMUNITIES, None, None])
        rows.append(
            (
                2**60 + i,
                batch,
                to_utc_datetime(now),
                post_id,
                community,
                _text(rng),
                created_utc,
                _text(rng),
                date,
            )
        )
    return rows


def _generate_submissions(rng: Random) -> list[tuple]:
    rows, now = [], float(START_EPOCH_SECONDS)
    edge_case_times = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        -0.5,
        1e300,
        1_577_836_800.9,
        253_402_300_800.0,
    ]
    for i in range(240):
        now += rng.choice([0, 0, 0.5, 300, 900, 900, 1_800])
        created_utc = (
            edge_case_times[i // 9 % len(edge_case_times)]
            if i % 9 == 0
            else now - rng.choice([0, 0.125, 5_000])
        )
        post_id = rng.choice(
            ["pinned", "pinned", f"p{i}", f"n{i}", f"n{i // 8}", f"N{i // 8}"]
        )
        connection_id = i // 70 + rng.choice([0, 0, 0, 1])
        post = (post_id, rng.choice(COMMUNITIES), _text(rng), created_utc, _text(rng))
        rows += [
            (2**60 + i, connection_id, to_utc_datetime(now), *post)
        ] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_json_line(rng: Random) -> str:
    post = {
        "title": _text(rng),
        "created_utc": START_EPOCH_SECONDS + rng.random() * 9_000,
        "text": _text(rng),
    }
    return json.dumps(post, ensure_ascii=rng.random() < 0.5)


def _generate_chunks(rng: Random, lines: list[str]) -> list[tuple]:
    truncated_stream = "\r\n\n".join(lines[20:40]) + '\n{"cut'
    streams = [
        "\n".join(lines) + "\n",
        "\n".join(lines[:20] + ["{}"]),
        truncated_stream,
        "{}",
        "\n",
    ]
    pending = dict(enumerate(streams))
    rows = [(-1, 9, "")]
    while pending:
        connection_id, chunk_size = rng.choice(list(pending)), rng.choice(
            [0, 1, 7, 60, 400, 1_024]
        )
        rows += [
            (len(rows) << 40, connection_id, pending[connection_id][:chunk_size])
        ] * rng.choice([1, 1, 1, 2])
        pending[connection_id] = pending[connection_id][chunk_size:]
        pending = {
            connection_id: remaining
            for connection_id, remaining in pending.items()
            if remaining
        }
    return rows
