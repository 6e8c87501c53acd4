"""Small synthetic test tables, with deliberately malformed and edge-case rows."""

import itertools
import math
import random
from datetime import UTC, datetime, timedelta

NAN, INF = math.nan, math.inf
HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)


def at(hours):
    """Return the UTC timestamp ``hours`` hours after the start of March 2025."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_stat_paragraph(markup):
    """Wrap markup in a ``powerstat`` paragraph."""
    return f'<p class="powerstat">{markup}</p>'


def passenger(passenger_id, survived, **overrides):
    """Build a labelled passenger row, using defaults for columns that are not overridden."""
    defaults = {
        "pclass": 1,
        "full_name": "Doe, Mx. Sam",
        "sex": "male",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": "007",
        "fare": 0.1,
        "cabin": None,
        "embarked": "S",
    }
    return (passenger_id, survived, *(defaults | overrides).values())


def drop_labels(passengers):
    """Return passenger rows without the label column."""
    return [(row[0], *row[2:]) for row in passengers]


CLASSES = [
    *(
        "Fighter",
        "Fighter",
        "Paladin",
        "Bard",
        "Wizard",
        "Fighter ",
        "fighter",
        "",
        None,
    ),
    *("Moth's Envoy", "Mk2 Rod", "a','b", "Tab\tbed\n", "Éclair, the 9", "Fighter_1"),
]
LEVELS = [
    *(
        "1",
        "1",
        "3",
        "2",
        " 7\t",
        "+7",
        "0000000000007",
        "-1",
        "2147483647",
        "2147483648",
    ),
    *("7.0", "\x007", "\u0667", "7\u2028", "HASH(0x1)", " ", "", None, "3\x0b"),
]
DESCRIPTIONS = [
    None,
    "",
    "no markup",
    make_stat_paragraph(""),
    make_stat_paragraph(" , "),
    make_stat_paragraph(
        "<b>Melee</b>  <b>Weapon</b>, weapon<br/>\n<b>Implement</b> 5 "
    ),
    make_stat_paragraph("  Total total A,b ÉCLAT x\u00a0y it's a','b"),
    make_stat_paragraph("Ranged &amp; burst&nbsp;1 &#10022; &amp;lt;")
    + make_stat_paragraph("Hit : a: b ")
    + make_stat_paragraph("Blast"),
    make_stat_paragraph(": lone")
    + make_stat_paragraph("melee melee<BR>personal")
    + make_stat_paragraph("Aim:"),
    f"<!-- {make_stat_paragraph('draft')} --><P CLASS='wide powerstat'>Burst<!-- x --><br />2</P>",
    '<p class="powerstat-note">no</p><div><p id="k" class=powerstat>Implement\x0bburst</div>tail',
    '<p class="powerstat"><i>Blast',
    make_stat_paragraph("melee " * 3000),
    make_stat_paragraph("Personal")
    + '<p class="publishedIn"><a href="x"> One,\nBook </a><a href="y">One, Book</a><a> </a>'
    + '<a href="z">Two &amp; Kin</a></p><p class="publishedIn"><a>Later</a></p>',
]
KEYWORD_LINES = [
    *(None, "", " ", "  ", "Fighter_1", " melee ranged", "Fighter_1 total total"),
    *(
        "Fighter_1 melee  weapon ",
        "Fighter_1 melee melee\tburst Melee",
        "Wizard_3 burst ranged",
    ),
    *(
        "a','b_1 it's '' x','y ',1",
        "Mk2_Rod_4 melee \uff5e \U0001f600",
        "Rod_99999999999 blast",
    ),
    *(
        "Fighter_-1 personal x\u2028y x\x85y",
        "Stranger_5 melee weapon",
        "melee burst",
        "Loner_1 q",
    ),
    "Bard_9 " + " ".join(f"w{i}" for i in range(150)),
]
COUNT_LINES = [
    *(
        None,
        "",
        "torn",
        "'Fighter_1','total',",
        "'Fighter_1','total',-3",
        " 'Fighter_1','total',1",
    ),
    *(
        "'Fighter_1','total',1234567890123",
        "'Fighter_1','total',3\u2028",
        "'Fighter_1','total',4",
    ),
    *(
        "'Wizard_3',  'total', 4",
        "'Cleric_2','total',9",
        "'Warlord_1','total',999999999999",
    ),
    *(
        "'Fighter_1','melee',3",
        "'Fighter_4','burst',1",
        "'Warden_1','blast',0",
        "'','',0",
    ),
    *("'Bard_3','implement',5", "'Bard_1','implement',5", "'Bard_1','total',2"),
    *(
        "'o'k_1','it's',2",
        "'o''k_1','''',3",
        "'Mk2_Rod_4','x\u2028y',1",
        "'a_1','b','total',7",
    ),
    *("'Rod_99999999999','ranged',2", "'_1_x_2','Total',2", "'Paladin_01','total',007"),
    *(f"'Rogue_1','{word}',1" for word in [*"abcdefghi", "\uff5e", "\U0001f600"]),
]
CSV_LINES = [
    '1,0,3,"Doe, Ms. A (""B, C"")",female,22,1,0,007,7.25,,S',
    '+2,9,-3," x ", male ,1e2,0,0,"",1.5E-3,"""",\\',
    '"3","","1","","",,"0","0",,,,',
    "9223372036854775807,1,1,a,b,1,0,0,t,1,c,S",
    *(
        None,
        "",
        ",,,,,,,,,,,",
        "4,1,1,a,b,1,0,0,t,1,c",
        "5,1,1,a,b,1,0,0,t,1,c,S,extra",
    ),
    *(
        '6,1,1,"open,b,1,0,0,t,1,c,S',
        '7,1,1,a"b,b,1,0,0,t,1,c,S',
        '8,1,1,"a"b,b,1,0,0,t,1,c,S',
    ),
    *("9,yes,1,a,b,1,0,0,t,1,c,S", "10,1,2147483648,a,b,1,0,0,t,1,c,S"),
    *(
        "11,1,1,a,b,NaN,0,0,t,1,c,S",
        "12,1,1,a,b,.5,0,0,t,1.,c,S",
        "13,1,1,a,b,1, 0,1.0,t,1,c,S",
    ),
    *("9223372036854775808,1,1,a,b,1,0,0,t,1,c,S", HEADER),
]
SAVED_MODEL = [
    ("intercept", -0.3, 0.5, 2.0),
    ("sex=female", 1.1, 0.4, 0.5),
    ("pclass=1", 0.6, 0.0, 1.0),
    ("pclass=02", 5.0, 0.0, 1.0),
    ("embarked=C", 0.2, 0.1, 1.0),
    ("embarked=Q", 9.0, 0.0, 0.0),
    ("embarked=", -0.7, 0.0, 1.0),
    ("embarked_other", 0.4, 0.2, 1.0),
    ("age", -0.3, 33.0, 13.0),
    ("sibsp", 0.2, 1.0, 0.0),
    ("fare", 0.3, 27.0, 40.0),
    ("shoe_size", 4.0, 1.0, 1.0),
]


def _make_power_rows():
    value_cycles = (
        itertools.cycle(values) for values in (CLASSES, LEVELS, DESCRIPTIONS)
    )
    names = itertools.cycle(["Rod", None, "", "É " * 20_000])
    return [
        (power_id, classname, next(names), level, description)
        for power_id, classname, level, description in zip(
            range(-5, 600), *value_cycles
        )
    ]


def _make_revision_rows(rng):
    revisions = []
    for revision_id in range(240):
        power_id = 7 if revision_id % 3 == 0 else rng.randrange(520, 640)
        withdrawn = rng.random() < 0.25
        fields = (
            rng.choice(CLASSES),
            "New",
            rng.choice(LEVELS),
            rng.choice(DESCRIPTIONS),
        )
        fields = (None,) * 4 if withdrawn else fields
        revisions.append(
            (revision_id, power_id, at(rng.randrange(6)), withdrawn, *fields)
        )
    return revisions + revisions[::7]


def _make_keyword_line_rows():
    common_lines = [
        "Fighter_1 melee weapon",
        "Wizard_3 burst arcane",
        "Paladin_5 melee divine",
    ] * 7
    return [
        (f"dump-{i % 3}.txt", i + 1, at(i * 5 % 49 - 0.001), line)
        for i, line in enumerate(KEYWORD_LINES + common_lines)
    ]


def _make_passenger_rows(rng, first_id, ports):
    names = [
        'Doe, Mr. "A", B',
        " a ,\tTHE Lady . x",
        "x,.y",
        "no title",
        "a. b, c",
        "",
        None,
    ]
    names += ["back\\slash\\", "two\nlines\r\nand\rmore", "#hash", '""', "É, ÉL. x"]
    return [
        passenger(
            first_id + i,
            rng.choice([0, 1] * 6 + [9, None]),
            pclass=rng.choice([1, 2, 3] * 5 + [0, 4, None]),
            full_name=rng.choice(names),
            sex=rng.choice(["male", "female"] * 8 + ["Male", "male ", "", None]),
            age=rng.choice([0.0, -1.0, 22.5, 40.0, 71.0, NAN, INF, None]),
            sibsp=rng.choice([0, 1, 8] * 4 + [None]),
            parch=rng.choice([0, 2] * 6 + [None]),
            ticket=rng.choice(["007", "1e5", "12", None]),
            fare=rng.choice([0.0, 7.25, 512.3292, 1e-7, -INF, NAN, None]),
            cabin=rng.choice(["", " ", "A1 A2", None]),
            embarked=rng.choice(ports),
        )
        for i in range(300)
    ]


def _make_csv_line_rows():
    files = {
        "mixed.csv": [HEADER, *CSV_LINES, CSV_LINES[0]],
        "clean.csv": [HEADER, *CSV_LINES[:4]],
        "header-only.csv": [HEADER.replace("Name", '"Na,me"')],
        "headless.csv": [None, CSV_LINES[0]],
    }
    return [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def _make_score_rows(rng):
    def sample_score(model):
        edge_case = rng.choice([0.0, -0.0, 0.3, 0.5, 0.7, 1.0, -1.0, 1.5, NAN, None])
        return rng.random() if model != "forest" and rng.random() < 0.7 else edge_case

    rows = [
        (
            i,
            model,
            sample_score(model),
            rng.choice([0, 1, 0, 1, 9, None]),
            at(rng.randrange(72)),
        )
        for i in range(150)
        for model in ("linear", "forest", "boosted", "Linear")
    ]
    rows += [(i, "one label", i / 10, 1, at(0)) for i in range(5)]
    rows += [(i, "", 0.25, i % 2, at(0)) for i in range(5)]
    return rows + rows[::5] + [rows[-1]] * 200


_RNG = random.Random(1)

EDGE_CASE_TABLES = {
    "powers": _make_power_rows(),
    "power_revisions": _make_revision_rows(_RNG),
    "class_sources": [
        ("Fighter", "Martial"),
        ("Paladin", "Martial"),
        ("Bard", ""),
        ("", "Void"),
    ],
    "keyword_lines": _make_keyword_line_rows(),
    "count_lines": [("counts.txt", *line) for line in enumerate(COUNT_LINES * 2, 1)],
    "passengers": _make_passenger_rows(
        _RNG, -3, ["S", "S", "C", "Q", "", "s", "01", None]
    ),
    "new_passengers": drop_labels(
        _make_passenger_rows(_RNG, 2**40, ["S", "C", "Q", "K", "", "1", None])
    ),
    "passenger_csv": _make_csv_line_rows(),
    "holdout_scores": _make_score_rows(_RNG),
    "saved_model": SAVED_MODEL,
    "pages": [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "<h1></h1><p>a<p>b</p>c<div class='x ad'>d"),
    ],
    "documents": [
        (1, "A,b  total\tTotal\x0bÉ x\u00a0y. ", "en", "web", 0),
        (2, None, None, "web", None),
        (3, "", None, None, 0),
        (4, "same", "en", None, 4),
        (5, "same", "en", None, 4),
    ],
}

# Minimal tables covering single rows, constant columns and all-null columns.
DEGENERATE_TABLES = {
    "powers": [(1, None, None, None, None)],
    "power_revisions": [(1, 2, at(0), True, None, None, None, None)],
    "class_sources": [("Fighter", "Martial")],
    "keyword_lines": [
        ("dump.txt", 1, at(0), "Fighter_1"),
        ("dump.txt", 2, at(0), None),
    ],
    "count_lines": [("counts.txt", 1, "'Fighter_1','melee',2")],
    "passengers": [passenger(i, i % 2, age=None, embarked=None) for i in range(7)],
    "new_passengers": drop_labels([passenger(1, 0), passenger(2, 0, sex="female")]),
    "passenger_csv": [("manifest.csv", 2, None)],
    "holdout_scores": [(1, "linear", 0.5, 1, at(0))],
    "saved_model": [],
    "pages": [(1, None, None)],
    "documents": [(1, None, None, None, None)],
}
