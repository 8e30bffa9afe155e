"""Generate a small edge-case dataset for every input table.

All data is synthetic, including the malformed values and the model replies.
The data is skewed: one school, one city and one file each hold about a third of their table's rows.
"""

import math
import random
from datetime import datetime, timedelta

from chalkline.columns import (
    CRIME_COLUMNS,
    MEASURED_FEATURES,
    RATIO_COLUMNS,
    RESULT_COLUMNS,
)
from chalkline.models import lstm
from chalkline.sources.headers import CRIME_HEADERS, DIRECTORY_HEADERS

EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "*",
        ".",
        "1.2.3",
        "5f",
        "12d",
        "NaN",
        "Infinity",
        "４２",
        "0x1p3",
        "1_0",
    ),
    *(
        "<5",
        ">95",
        "< 5",
        "<5%",
        "38.5%",
        "1,234",
        '="15.20"',
        "Not Found",
        "1e",
        "e1",
        "--1",
    ),
    *(
        " 41.2 ",
        "7\n",
        "\t8\r\n",
        "+27",
        "33.",
        ".5",
        "4.5e1",
        "-1.5e1",
        "007",
        "5 ",
        "\x0b5",
    ),
    *("1e999", "9" * 400, "0." + "3" * 40),
]
EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "\t",
        "Oak ",
        'The "Elm", East',
        "St. Ann: Annex",
        "École Öst",
        "a\\b",
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "#1 school",
        "\U0001f3eb school",
        "Ａ school",
        "x" * 700,
    ),
]
NAMES = [f"School {number}" for number in range(45)]
CODES = [f"0{number}{letter}" for number in range(14) for letter in "aAb"]
CITIES = [
    "Port Averly",
    "Dunby",
    "dunby ",
    "ÉLMS",
    "Not Found",
    "Averly-Tressick",
    "",
    None,
]
AREA_TYPES = [
    *("County", "county sheriff", "Consolidated City-County", "University", "a/b c%"),
    *(" Municipality ", "municipality", "\tMunicipality", "", None),
]
OLD_HEADER = (
    "school_code name grade_span subject grade type subgroup num_tested pct_notprof "
    "pct_l1 pct_l2 pct_l3 pct_l4 pct_l5 pct_ccr"
).split()
NEW_HEADER = [*OLD_HEADER[:9], *OLD_HEADER[11:], "pct_glp", "avg_score"]


class RowGenerator(random.Random):
    """Generate random rows for each table as dictionaries."""

    def mostly(self, default, alternatives, default_probability=0.85):
        return (
            default
            if self.random() < default_probability
            else self.choice(alternatives)
        )

    def percentage(self):
        return self.mostly(f"{self.uniform(5, 95):.1f}", EDGE_CASE_CELLS, 0.93)

    def count(self):
        return self.mostly(
            str(self.choice([0, 0, 3, 40, 512, 9000])), [None, "", "n/r", " 7.0"]
        )

    def double(self):
        return self.mostly(
            self.uniform(20, 70), [None, math.nan, math.inf, -math.inf, 0.0]
        )

    def name(self):
        return self.mostly(self.mostly(NAMES[0], NAMES, 0.35), EDGE_CASE_NAMES)

    def any_case(self, text):
        return text and self.choice([text, text.upper(), text.lower()])

    def cohort(self):
        return {
            "school_code": self.mostly(
                self.mostly(CODES[0], CODES, 0.35), [None, "", " 01a"]
            ),
            "grade": self.mostly("ALL", ["03", "HS", "All", "", None], 0.7),
            "subgroup": self.mostly("ALL", ["LOWINC", "LANG", "ALL ", "", None], 0.7),
        }

    def result(self):
        return {name: self.percentage() for name in RESULT_COLUMNS} | {
            **self.cohort(),
            "school_name": self.name(),
            "grade_span": self.mostly(
                self.choice(["PK-05", "09-12"]), ["03/05", "", None]
            ),
            "subject": self.mostly(
                self.choice(["MATH", "READ"]), ["ART/DES", "Math", "", None]
            ),
            "test_type": self.mostly("ALL", ["STD", "all", None]),
        }

    def crimes(self):
        return {name: self.count() for name in CRIME_COLUMNS}

    def numbered(self, id_column, rows, copies=0):
        """Assign unique random IDs to the rows, then append ``copies`` duplicate rows."""
        ids = self.sample(range(-5, 3 * len(rows)), len(rows))
        rows = [
            {id_column: row_id, **row} for row_id, row in zip(ids, rows, strict=True)
        ]
        return rows + self.choices(rows, k=copies)

    def lines(self, lines_by_file):
        """Return shuffled raw-line rows. A None line is skipped, leaving a gap in ``line_no``."""
        rows = [
            {
                "file_name": name,
                "line_no": line_no,
                "raw_line": line + self.choice(["", "", "\r"]),
            }
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]
        return self.sample(rows, len(rows))

    def ragged(self, fields, separator):
        num_fields = self.mostly(len(fields), range(len(fields) + 2), 0.7)
        line = separator.join(
            (field or "") for field in [*fields, "extra"][:num_fields]
        )
        return line.replace("\n", "")

    def result_lines(self):
        def generate_lines(num_lines):
            results = (self.result() for _ in range(num_lines))
            return [
                self.ragged([row[c] for c in RESULT_COLUMNS[:15]], "\t")
                for row in results
            ]

        return self.lines(
            {
                "r_2018.txt": ["\t".join(OLD_HEADER), *generate_lines(30)],
                "r 2021 (1).txt": ["\t".join(NEW_HEADER), *generate_lines(90)],
                "r_202299.txt": [
                    "  " + "  ".join([*NEW_HEADER, "pct_l1"]),
                    *generate_lines(30),
                ],
                "r_2023_twice.txt": [
                    "\t".join([*NEW_HEADER[:13], "school_name", "grade"])
                ]
                + generate_lines(20),
                "r_2024_short.txt": ["name misspelt grade", *generate_lines(20)],
                "r_0016.txt": ["", *generate_lines(5)],
                "r_2024_bare.txt": ["\t".join(NEW_HEADER)],
                "r_2020_headless.txt": [None, *generate_lines(5)],
                "r_２０２１.txt": ["\t".join(NEW_HEADER), *generate_lines(5)],
            }
        )

    def entry(self):
        return {name: self.percentage() for name in RATIO_COLUMNS.values()} | {
            "school_name": self.any_case(self.name()),
            "county_name": self.choice(
                ["Ash County", "Elm, County", "ash county", "", None]
            ),
            "city": self.any_case(self.mostly(CITIES[0], CITIES, 0.3)),
        }

    def directory_lines(self):
        def maybe_quote(text):
            return text and self.choice([text, '"' + text.replace('"', '""') + '"'])

        def generate_lines(headers):
            entries = (self.entry() for _ in range(40))
            rows = (
                [maybe_quote(e.get(DIRECTORY_HEADERS.get(h))) for h in headers]
                for e in entries
            )
            malformed = [
                '"unclosed,a',
                '"closed"text,a',
                '"a""',
                'in"side,"",""""',
                " ",
                ",",
            ]
            return [
                ",".join(map(maybe_quote, headers)),
                *(self.ragged(r, ",") for r in rows),
                *malformed,
            ]

        headers = list(DIRECTORY_HEADERS)
        return self.lines(
            {
                "a.csv": generate_lines(headers),
                "b.csv": generate_lines(
                    [*headers[:4:-1], "city", " School Name", *headers[:3], headers[1]]
                ),
                "headless.csv": [None, *generate_lines(headers)],
            }
        )

    def report(self):
        return {
            "area_name": self.any_case(self.choice(CITIES)),
            "area_type": self.mostly("Municipality", AREA_TYPES, 0.6),
            "crime_year": self.choice([2016, 2018, 2021, 2022, 2023, 2024, None]),
            **self.crimes(),
        }

    def crime_lines(self):
        def generate_fields(headers):
            report = self.report()
            report["crime_year"] = self.mostly(
                str(report["crime_year"]), ["FY21", " 2021", "21"]
            )
            return [report.get(CRIME_HEADERS.get(header)) for header in headers]

        def generate_lines(headers, separator):
            return [
                separator.join(headers),
                *(self.ragged(generate_fields(headers), ";") for _ in range(50)),
            ]

        headers = list(CRIME_HEADERS)
        return self.lines(
            {
                "a.txt": generate_lines(headers, ";"),
                "b.txt": generate_lines([*headers[-2::-1], "Remark", "Rape"], " ;\t"),
                "headless.txt": [None, *generate_lines(headers, ";")],
            }
        )

    def school_results(self):
        file_names = [
            "r-2018.csv",
            "late-2021-v2.csv",
            "r-2024.csv",
            "r-2016.csv",
            "r-2025.csv",
        ]
        file_names += ["r-2022.csv.bak", "draft.csv", "r-2023.CSV"]
        rows = [
            {"file_name": self.mostly("r-2021.csv", file_names, 0.35), **self.result()}
            for _ in range(300)
        ]
        return self.numbered("row_id", rows + self.choices(rows, k=15), copies=15)

    def school_directory(self):
        return self.numbered("entry_id", [self.entry() for _ in range(90)])

    def crime_reports(self):
        return self.numbered("report_id", [self.report() for _ in range(70)])

    def county_replies(self):
        templates = ["{}:Ash", " {} :\tELM County\n", "{}:", ":Ash", "{}：Ash"]
        templates += ["Sure:\n{}:Oak", "", "{}"]
        names = [self.name() for _ in range(150)]
        rows = [
            {
                "school_name": self.any_case(name),
                "reply": self.mostly(
                    self.choice(templates).format(self.any_case(name)), [None]
                ),
            }
            for name in names
        ]
        return self.numbered("reply_id", rows)

    def place(self):
        return {
            "county": self.choice(["Ash County", "Elm County", "Not Found", "", None]),
            "city": self.mostly(
                f"town {self.randrange(300)}", ["port averly"] * 5 + CITIES, 0.4
            ),
        }

    def cohort_years(self):
        rows = [
            {
                "school_year": self.choice([1999, 2018, 2021, 2022, 2023, 2024]),
                **self.result(),
                **self.place(),
                **self.report(),
                "ratio": self.percentage(),
            }
            for _ in range(2200)
        ]
        for row in self.sample(rows, 60):
            row["school_code"] = f"rare {self.randrange(40)}"
        valid_row = dict.fromkeys([*RESULT_COLUMNS, *CRIME_COLUMNS, "ratio"], "0.1") | {
            **dict.fromkeys(["grade", "subgroup", "test_type"], "ALL"),
            "area_type": "Municipality",
        }
        single_row_year = [valid_row | {"school_year": 2017}]
        constant_target_year = [
            valid_row | {"school_year": 2020, "pct_l3": str(pct)} for pct in range(7)
        ]
        return self.numbered("row_id", rows + single_row_year + constant_target_year)

    def moment(self):
        return datetime(2025, 8, 1) + timedelta(hours=self.randrange(4))

    def published_predictions(self):
        rows = [
            {
                "scored_at": self.moment(),
                **self.cohort(),
                "actual_pct_ccr": self.double(),
                "predicted_pct_ccr": self.double(),
            }
            for _ in range(400)
        ]
        return self.numbered("prediction_id", rows, copies=25)

    def score_requests(self):
        rows = [
            {
                "requested_at": self.moment(),
                "school_year": self.mostly(
                    2024, [None, 24, 1999, 2000, 2100, 2101], 0.5
                ),
                "subject": self.choice(["MATH", "NEW", None]),
                **self.cohort(),
                **self.place(),
                **{
                    name: self.mostly(self.double(), [None], 0.6)
                    for name in MEASURED_FEATURES
                },
            }
            for _ in range(150)
        ]
        return self.numbered("request_id", rows, copies=15)

    def saved_models(self):
        def generate_model(model_id, cities):
            weights = {
                name: [self.gauss(0, 0.2) for _ in range(size)]
                for name, size in zip(lstm.SHAPES, lstm.SIZES, strict=True)
            }
            return weights | {
                "model_id": model_id,
                "grade_labels": ["HS", "ALL", ""],
                "subgroup_labels": ["ALL", "GONE", "LANG"],
                "county_labels": ["Elm County", 'say "when"'],
                "city_labels": cities,
                "subject_labels": ["MATH", "READ"],
                "x_mean": [1900.0, *(self.uniform(1, 50) for _ in range(12))],
                "x_std": [self.uniform(100, 900) for _ in range(8)]
                + [2.0, 2.0, 2.0, 90.0, 2.0],
                "y_mean": 43.0,
                "y_std": 21.0,
                "out_bias": 0.1,
            }

        return [
            generate_model(7, ["", *(f"town {i}" for i in range(200))]),
            generate_model(3, []),
        ]
