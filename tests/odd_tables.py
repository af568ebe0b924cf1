"""Small input tables of edge-case rows.

All data here is synthetic, including the companies, the model replies and the corrupted JSON.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
CHART_EMOJI = "\N{CHART WITH UPWARDS TREND}"


def at(days: float) -> datetime:
    return datetime(2025, 2, 1, tzinfo=UTC) + timedelta(days=days)


RESERVE_TEXT = (
    "In 2006, 2005 and 2004, the Warranty Reserve moved by $1,204 million, "
    f"$(4.07){NBSP}BILLION and $0 million, respectively."
)
PRO_FORMA_TEXT = (
    "On a pro forma basis the warranty reserve moved by $9 million and $8 million in 2006 and "
    "2005, respectively!"
)
MISMATCHED_COUNTS_TEXT = (
    "The warranty reserve moved by $1 million in 2003 and 2002, respectively."
)
RESTATED_TEXT = (
    "The warranty reserve moved by $5 million, $1.204 billion, $(4,080) million, $3 million and "
    "$7 million in 2007, 2006, 2005, 2004 and 2007, respectively."
)
YEARLIKE_TEXT = (
    "FY2001 aside, 1899 and 20055 too, 2003$2004 million2002 and ($ 40 million, $(18 million) "
    "1999 had $(0) million, RESPECTIVELY?"
)
DIVISIONS_TEXT = (
    "Our divisions are Marine Freight Leasing, Café Concessions and Air Cargo."
)
FILLER_TEXT = "The harbor was busy, the ferries ran on time. "

VARIABLE_SPECS = [
    dict(
        variable="reserve",
        kind="numeric",
        display_name="Warranty Reserve",
        tag="warranty",
        anchors=["WARRANTY reserve", "", None, "moved by"],
        excludes=["Pro Forma", ""],
        system_msg="Answer in JSON.",
        template='Reserve in {year}? {hint} {context} As {"value": 0} for {year}.',
        hint_early="early {year} {context}",
    ),
    dict(
        variable="divisions",
        kind="categorical",
        display_name="Reporting Divisions",
        tag="names",
        template="{context}|{hint}",
        hint_early="old",
        hint_late="new",
    ),
    ("unanchored", "numeric", "Unanchored", "plain", [""], None, None, ""),
    ("closing", "date", "Closing Date", "dates", ["the"], None, None, "When?"),
    ("unasked", "numeric", "Without Queries", "plain", ["had"], None, None, ""),
]

VARIABLE_QUERIES = [
    ("reserve", 0, "the reserve"),
    ("reserve", 1, "warranty reserve moved by million respectively zzyqx"),
    ("reserve", 5, "the reserve"),
    ("divisions", 0, "divisions divisions cargo"),
    ("divisions", 1, "— ? —"),
    ("unanchored", 0, "warranty"),
    ("closing", 0, "harbor ferries"),
    ("unregistered", 0, "marine harbor"),
]

LABEL_VOCAB = [
    *(
        ("divisions", label)
        for label in ["Marine Freight", "Marine Freight Leasing", "AIR CARGO"]
    ),
    *(
        ("divisions", label)
        for label in [f" air cargo{NBSP}", "CAFÉ Concessions", "Unused"]
    ),
    *(("divisions", label) for label in ["", None]),
    ("divisions", "part 3"),
    ("reserve", "warranty"),
    ("regions", "Harbor"),
    ("regions", "Harbor"),
]


def _make_filing(
    doc_id: int,
    split: str,
    cik: str | None,
    year: str | None,
    day: float,
    **extra_fields,
) -> dict:
    base_fields = dict(
        doc_id=doc_id, split=split, cik=cik, year=year, file_name=f"{doc_id}.txt"
    )
    return {**base_fields, "landed_at": at(day), **extra_fields}


FILINGS = [
    _make_filing(
        1,
        "test",
        "0007",
        "2006",
        1,
        company="Acme",
        section_1=f"Item 1. Copy\n{RESTATED_TEXT}",
    ),
    _make_filing(
        2,
        "train",
        "7",
        " 2006 ",
        20,
        company=f" ACME{NBSP} Lines ",
        section_1=f"Item 1. Business\r\n{FILLER_TEXT * 50}{DIVISIONS_TEXT}",
        section_1a="",
        section_2=f" {IDEOGRAPHIC_SPACE}\n",
        section_7=(
            f"ITEM{NBSP}7.\nResults {CHART_EMOJI}\n{PRO_FORMA_TEXT} {RESERVE_TEXT}\nitem 7 of it\n{'tide, ' * 700}"
        ),
        section_15=f"{CHART_EMOJI * 2500}{' ' * 4500}end{NBSP}\n",
    ),
    _make_filing(
        3,
        "train",
        "007",
        "2007",
        3,
        company="Acme",
        section_1=FILLER_TEXT,
        section_7=RESTATED_TEXT,
    ),
    _make_filing(
        4,
        "train",
        "7",
        "2007",
        4,
        company="",
        section_1="Item 1. A\nx",
        section_7=RESERVE_TEXT,
    ),
    _make_filing(5, "train", "8", "2006", 5, company="acme lines", section_3=""),
    _make_filing(6, "validation", "8", None, 2, company="Beta", section_1=RESERVE_TEXT),
    _make_filing(
        7,
        "extra",
        None,
        "2006",
        6,
        company="Beta",
        section_1=f"{MISMATCHED_COUNTS_TEXT} {RESERVE_TEXT}",
    ),
    _make_filing(8, "other", "000", None, 30, section_9b=" "),
    _make_filing(9, "train", "9", "FY2005", 7, company="BETA", section_1=RESERVE_TEXT),
    _make_filing(10, "test", "10", "2005\n", 8, company="Gamma"),
    _make_filing(
        11,
        "test",
        "11",
        "2005",
        9,
        section_1="年度报告",
        section_2="one",
        section_3="a b a",
    ),
    _make_filing(
        12,
        "test",
        "11",
        "2006",
        9,
        section_1="now",
        section_2="two",
        section_3="A, a; B",
    ),
    _make_filing(13, "test", "12", "2009", 10, section_5=""),
    _make_filing(14, "train", "12", "2009", 25, section_5=DIVISIONS_TEXT),
]

PASSAGES = [
    (100, 0, "7", 2006, f"{FILLER_TEXT}{PRO_FORMA_TEXT} {RESERVE_TEXT} {FILLER_TEXT}"),
    (
        100,
        1,
        "7",
        2006,
        f"A subsidiary division is Tiny Unit.\n{DIVISIONS_TEXT} {{year}} {{hint}}",
    ),
    (100, 3, None, 2006, f"Divisions of the cargo. {MISMATCHED_COUNTS_TEXT}"),
    (100, 4, "7", 2006, ""),
    (100, 70000, "7", 2009, f"— ? {CHART_EMOJI}"),
    (100, 70001, "7", 2006, FILLER_TEXT),
    (100, 70002, "7", 2006, FILLER_TEXT),
    (101, 2, "7", 2007, f"{NBSP}{RESTATED_TEXT}\r\n\n{YEARLIKE_TEXT}"),
    (101, 3, "7", 2007, "Air cargo and the harbor harbor harbor."),
    (101, 4, "7", 2007, "年度报告"),
    (102, 0, "7", 2007, f"{RESERVE_TEXT} Marine freight."),
    (103, 0, None, 2010, RESERVE_TEXT),
    (103, 1, "7", 2010, f"{DIVISIONS_TEXT} \N{KELVIN SIGN}elvin snake_case"),
    (104, 0, "8", 2002, "..."),
    (105, 0, "8", 2003, "the"),
    *(
        (106, n, "9", 2008, f"The reserve {'harbor ' * (n % 4)}note{n % 9}")
        for n in range(14)
    ),
]


def _make_ground_truth_json(*entries: object) -> str:
    return json.dumps({"metadata": {}, "ground_truth": entries}, indent=2)


def _make_ground_truth_entry(year: object, **values: object) -> dict:
    source_chunk_ids = [3, 0, 3, 99, "1", None]
    variables = {
        name: {"value": values[name], "source_chunk_ids": source_chunk_ids}
        for name in values
    }
    return {"year": year, "filing_date": None, "variables": variables}


_LABELS = [
    "Marine Freight Leasing",
    f"{NBSP}AIR CARGO ",
    "air cargo",
    'Tugs, "Big"\nand Not',
    " ",
]

DOC_ANNOTATIONS = [
    (1, 100, at(1), _make_ground_truth_json(_make_ground_truth_entry(2006, reserve=1))),
    (2, 100, at(5), _make_ground_truth_json(_make_ground_truth_entry(2006, reserve=2))),
    (
        3,
        100,
        at(5),
        _make_ground_truth_json(
            _make_ground_truth_entry(2006, reserve=3, unanchored=3),
            _make_ground_truth_entry(
                2006, reserve="+1204.0", divisions=_LABELS, closing="May", stray=1
            ),
            _make_ground_truth_entry(2005, reserve=-4070, divisions=[]),
            _make_ground_truth_entry(2004, reserve=0, divisions="Air Cargo"),
            _make_ground_truth_entry(2003, reserve="n/a", divisions=["a", 1]),
            _make_ground_truth_entry(
                2002, reserve=100, divisions=["a", None], unanchored=None
            ),
            _make_ground_truth_entry(None, reserve=5),
            _make_ground_truth_entry("2001", reserve=5),
            _make_ground_truth_entry(2000.5, reserve=5),
            {
                "year": 1999,
                "variables": {"reserve": None, "divisions": 7, "closing": {}},
            },
            {"year": 1998, "variables": None},
            None,
            "text",
        ),
    ),
    (
        4,
        100,
        at(9),
        _make_ground_truth_json(_make_ground_truth_entry(2006, reserve=4))[:-5],
    ),
    (
        5,
        100,
        at(9),
        _make_ground_truth_json(_make_ground_truth_entry(2006, reserve=5))
        + " trailing",
    ),
    (6, 101, at(1), _make_ground_truth_json(_make_ground_truth_entry(2007, reserve=5))),
    (7, 101, at(2), _make_ground_truth_json()),
    (8, 102, at(1), None),
    (9, 102, at(1), '{"ground_truth": {"year": 2006}}'),
    (10, 102, at(1), "[1]"),
    (
        11,
        2,
        at(1),
        _make_ground_truth_json(
            _make_ground_truth_entry(2006, reserve=1200, divisions=_LABELS[:3]),
            _make_ground_truth_entry(2004, reserve=0),
        ),
    ),
    (
        12,
        999,
        at(1),
        _make_ground_truth_json(_make_ground_truth_entry(2006, reserve=1e3)),
    ),
    (
        13,
        106,
        at(1),
        _make_ground_truth_json(
            _make_ground_truth_entry(2008, reserve=1, unregistered=2)
        ),
    ),
]

REPLY_TEXTS = [
    f'{{"value": 1204, "source_text": "the  WARRANTY{NBSP}reserve\\nmoved "}}',
    '```json\n{"value": -1204, "source_text": "made up"}\n```',
    'Here:\n```\n{"value": 1.204e9, "source_text": " "}\n``` and ```{}```',
    '```json{"value": "-4070", "source_text": 5}',
    f'{IDEOGRAPHIC_SPACE}{{"value": 1300.5, "source_text": "harbor was busy"}}{NBSP}',
    '{"value": 0}',
    '{"value": 101}',
    '{"value": "1,204"}',
    '{"value": "12d"}',
    '{"value": "12\\n"}',
    '{"value": true}',
    '{"value": {"value": 1}}',
    '{"value": null, "source_text": ""}',
    "{}",
    json.dumps({"value": _LABELS, "source_text": DIVISIONS_TEXT}),
    '```json\n["Air Cargo", "json tools"]\n```',
    '["air cargo"]',
    "[]",
    '["a", null]',
    "[null]",
    '["a", 1]',
    "355",
    '"text"',
    "null",
    None,
    "",
    "```",
    "{'value': 1}",
    '{"value": 1,}',
    '{"value": 1} ok',
    '{"value": 1}]',
    '{"value": 1}, 2',
    '{"value": NaN}',
    '{"value": 01}',
    '{"value": [1',
    "```JSON\n{}\n```",
]


def _make_model_replies() -> list[tuple]:
    tasks = [
        (100, 2006, "reserve"),
        (100, 2004, "reserve"),
        (100, 2002, "reserve"),
        (100, 2006, "divisions"),
        (100, 2005, "divisions"),
        (100, 2006, "closing"),
        (999, 2006, "reserve"),
        (100, 2006, "unasked"),
        (2, 2006, "stray"),
    ]
    calls = [
        (run_id, *task, 1, text)
        for run_id, text in enumerate(REPLY_TEXTS)
        for task in tasks
    ]
    valid_reply = REPLY_TEXTS[0]
    invalid_reply = "no idea"
    calls += [
        (50, 2, 2006, "reserve", 2, valid_reply),
        (50, 2, 2006, "reserve", 1, invalid_reply),
        (50, 2, 2006, "reserve", 2, "{}"),
        (49, 2, 2006, "reserve", 1, '{"value": 1}'),
        (50, 2, 2006, "divisions", 3, REPLY_TEXTS[16]),
        (50, 2, 2005, "divisions", 1, "[]"),
        (50, 101, 2007, "reserve", 3, None),
        (50, 101, 2006, "reserve", 2, invalid_reply),
        (50, 101, 2005, "reserve", 1, "355"),
        (50, 101, 2005, "reserve", 2, valid_reply),
        (50, 101, 2004, "reserve", 4, valid_reply),
    ]
    rows = [
        (n, *call[:-1], f"model-{n % 4}", at(-(call[0] // 2) / 48))
        + ((None, None) if n % 7 == 0 else (n * 37 % 90, [200, 429, 500][n % 3]))
        + (call[-1],)
        for n, call in enumerate(calls)
    ]
    return rows + rows[::10]


RUN_REQUESTS = [
    (1, "0007", 2006, None, at(1)),
    (1, "0007", 2006, None, at(1)),
    (2, "7", None, " 2006 ,2004,02006", at(-6)),
    (3, "7", 2006, "2006,", at(-6.00001)),
    (4, "7", 2006, "2001,2006", at(0.99999)),
    (5, "7", 2006, f"2006{NBSP},-2005,1234567890", at(2)),
    (6, "8", 2006, "", at(1)),
    (7, None, 2006, "2005", at(40)),
    (8, "000", 2007, None, at(1)),
    (9, "404", 2006, "2006", at(1)),
    (10, "12", 2009, "2009", at(9)),
]

DOC_QUESTIONS = [
    (1, 100, "harbor FERRIES zzyqx", None, at(1)),
    (1, 100, "harbor FERRIES zzyqx", None, at(1)),
    (2, 100, "the the reserve", 1, at(1)),
    (3, 100, "reserve", 0, at(1)),
    (4, 100, "reserve", -1, at(1)),
    (5, 100, None, 3, at(1)),
    (6, 100, "?", 3, at(1)),
    (7, 102, "marine", 3, at(1)),
    (8, 999, "reserve", 3, at(1)),
    (9, 106, "reserve", 3, at(1)),
    (10, 106, "harbor note1", 2_000_000_000, at(1)),
    (11, 104, "anything", 3, at(1)),
]

SAVED_SEARCHES = [
    (1, "harbor harbor", None, None),
    (2, "The, RESERVE!", 2008, 3),
    (3, "the", None, 5000),
    (4, "warranty zzyqx", None, 2),
    (5, "zzyqx", None, 2),
    (6, "reserve", 1990, 2),
    (7, "reserve", None, 0),
    (8, None, None, 2),
    (9, "年度报告", None, 2),
    (10, "kelvin snake_case", None, 2),
    (11, "the ferries ran on time", None, 2),
]

DOCUMENTS = [
    (1, None),
    (2, f" \n{NBSP}"),
    (3, FILLER_TEXT * 120),
    (4, FILLER_TEXT * 120),
    (5, "Item 1. First\n" + "x" * 1990 + "\nItem 2. Second\n" + "a\n\n" * 900),
    (6, "short\nItem 3. Third\n" + "y" * 1001 + ". " + "y" * 3000),
]

EDGE_CASE_TABLES = {
    "filings": FILINGS,
    "passages": PASSAGES,
    "doc_annotations": DOC_ANNOTATIONS,
    "model_replies": _make_model_replies(),
    "run_requests": RUN_REQUESTS,
    "doc_questions": DOC_QUESTIONS,
    "saved_searches": SAVED_SEARCHES,
    "variable_specs": VARIABLE_SPECS,
    "variable_queries": VARIABLE_QUERIES,
    "label_vocab": LABEL_VOCAB,
    "documents": DOCUMENTS,
    "benchmark": [(1, FILLER_TEXT), (2, "first second"), (3, "")],
}
