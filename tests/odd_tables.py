"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately malformed response bodies. Values have low cardinality and keys are
often duplicated, so that ties, constants, zeros and means with odd denominators are common.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

BASE_TIMESTAMP = datetime(2025, 6, 30, 23, 30, tzinfo=timezone.utc)

AREA_NAMES = [
    "Alder",
    "alder",
    " Alder ",
    'Birch, "Upper"',
    "Cedar\r\nfalls",
    "",
    "Édel",
    "Édel",
    "Ａ",
    "\U0001d400",
]
AREA_NAMES += ["Alder", "Long" * 13, "Flat", "Straight", "Silent"]
INDUSTRIES = ["Technology", "Total", "Freight", "technology "]
INDUSTRY_LABELS = [
    "Total industry",
    "Information",
    "Informaton",
    "INFORMATION",
    "Frakt ø",
    "",
    "Something else",
    None,
]


def timestamp_at(hours: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(hours=hours)


def cube(
    dimension_labels: dict[str, dict[str, str]], values: list | dict, **overrides
) -> str:
    """Build a JSON-stat body. Index objects list their codes in reverse, so parsers cannot rely on key order."""
    dimensions = {
        name: {
            "category": {
                "index": {code: n for n, code in reversed(list(enumerate(labels)))},
                "label": labels,
            }
        }
        for name, labels in dimension_labels.items()
    }
    sizes = [len(labels) for labels in dimension_labels.values()]
    return json.dumps(
        {
            "id": list(dimension_labels),
            "size": sizes,
            "dimension": dimensions,
            "value": values,
        }
        | overrides
    )


def build_series_body(
    series: dict[str, list[tuple]], status: str | None = "REQUEST_SUCCEEDED", **fields
) -> str:
    """Build a series response body from ``(year, period, value)`` string tuples."""
    entries = [
        {
            "seriesID": series_id,
            "data": [
                {"year": y, "period": p, "periodName": "Any", "value": v}
                for y, p, v in data
            ],
        }
        for series_id, data in series.items()
    ]
    return json.dumps({"status": status, "Results": {"series": entries}} | fields)


def _build_areas() -> list[tuple]:
    control_area_ids = {1: 2, 3: 2, 4: 2, 5: 6, 7: 7, 8: 99, 11: 13, 14: 13, 15: 1}
    countries = [
        ("Norland", "NLK", "NORSTAT"),
        ("Sudria", "USD", "SUDRIAN BUREAU"),
        ("Ostia", "OSTI", "OST"),
    ]
    return [
        (n, name, *countries[n % 3], control_area_ids.get(n))
        for n, name in enumerate(AREA_NAMES, 1)
    ]


def _generate_panel(rng: random.Random, values: list, industries: list) -> list[tuple]:
    """Generate ``(area, year, industry, value)`` rows."""
    rows = []
    for industry in industries:
        for year in range(2013, 2025):
            rows += [
                ("Flat", year, industry, values[0]),
                ("Straight", year, industry, values[1] + year - 2000),
            ]
            for area in [*AREA_NAMES[:-3], "Nowhere"]:
                rows += [
                    (area, year, industry, rng.choice(values))
                    for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 4]))
                ]
    return rows + [
        ("Lone", 2009, industries[0], values[0]),
        ("Void", 2016, industries[0], None),
    ]


def _generate_cube_responses(rng: random.Random) -> list[tuple]:
    years = {"2009": "2009", "2019": "2019", "y20": "2020", "2021": "2021*"}
    industries = {"T": "Total industry", "J": "Information", "X": "Frakt ø"}
    measures = {"Bill": "Wages", "Heads": "Employed", "H": "Hours"}
    dimensions_by_dataset = {
        "unemployment": {
            "Sex": {"0": "All persons", "1": "Men"},
            "Tid": years,
            "Age": {"15-74": "15 to 74"},
            "Contents": {"Rate": "Jobless rate"},
        },
        "wages": {"Contents": measures, "Industry": industries, "TIME": years},
        "employment": {
            "Year": years,
            "Industry": industries,
            "Contents": {"Heads": "Employed"},
        },
    }
    rows = []
    for area_id in (1, 1, 2, 3, 5, 6, 11, 99):
        for dataset, dimensions in dimensions_by_dataset.items():
            dense = rng.choices(
                [None, 0, 4.125, 32.3, 8, 12345678.9, -2.5],
                k=math.prod(map(len, dimensions.values())),
            )
            sparse = {
                str(n): value for n, value in enumerate(dense) if rng.random() < 0.7
            }
            rows.append(
                (area_id, dataset, 200, cube(dimensions, rng.choice([dense, sparse])))
            )

    base_dimensions = {
        "Contents": {"Heads": "Employed"},
        "Tid": {"2020": "2020", "2021": "2021"},
    }
    compact_dimensions = {
        "Contents": {"category": {"label": {"Heads": "Employed"}}},
        "Tid": {"category": {"index": ["2021", "2020"]}},
    }
    bodies = [
        cube(base_dimensions, [1, 2], dimension=compact_dimensions),
        cube(base_dimensions, {}),
        cube({"Period": {"2020": "2020"}}, [1]),
        cube(base_dimensions, [1]),
        cube(base_dimensions, {"2": 1}),
        cube(base_dimensions, {"-1": 1}),
        cube(base_dimensions, "none"),
        cube(base_dimensions, [1, 2], size=[2]),
        cube(base_dimensions, [1, 2], size=[2, 1]),
        cube(base_dimensions, [1, 2], dimension={}),
        cube(base_dimensions, [1, 2])[:-1],
        cube(base_dimensions, [1, 2]) + " trailing",
        "{}",
        "[]",
        "",
        None,
    ]
    rows += [(4, "employment", 200, body) for body in bodies]
    rows += [
        (7, "wages", 200, cube({"Tid": {}}, [])),
        (8, None, 200, bodies[0]),
        (8, "prices", 200, bodies[0]),
    ]
    return rows + [(9, "wages", 500, bodies[0]), (9, "wages", None, None)]


def _generate_series_responses(
    rng: random.Random, series_ids: list[str]
) -> list[tuple]:
    def generate_observations() -> list[tuple]:
        years = ["2009", "2019", "2019", "2020", "2020", "2026", "FY20", "2020\n", None]
        periods = ["M01", "M01", "M02", "M12", "M13", "m05", None]
        values = [
            "4.1",
            "4.10",
            "30.005",
            "-0",
            "0",
            "-",
            "-",
            " 4.1",
            "4,1",
            "1e3",
            "NaN",
            "",
            None,
        ]
        count = rng.choice([0, 30, 30])
        return [
            (rng.choice(years), rng.choice(periods), rng.choice(values))
            for _ in range(count)
        ]

    bodies = [
        build_series_body(
            {
                series_id: generate_observations()
                for series_id in rng.sample(series_ids, 6)
            }
        )
        for _ in range(10)
    ]
    bodies += [
        bodies[0],
        build_series_body(
            {series_ids[0]: [("2020", "M03", "7.7")]},
            "REQUEST_CUT",
            message=["Too long", "Try again"],
        ),
        build_series_body(
            {series_ids[0]: [("2020", "M04", "7.8")]}, None, message="not a list"
        ),
        build_series_body({}, "REQUEST_REFUSED", message=[]),
        '{"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"data": [{}]}, {"seriesID": "bare"}]}}',
        '{"status": "REQUEST_SUCCEEDED", "Results": []}',
        "{'status': 'REQUEST_SUCCEEDED'}",
        "\n" + bodies[1] + "\n",
        bodies[1][:-2],
        bodies[1] + "}",
        f"[{bodies[1]}]",
        "null",
        "",
        None,
    ]
    return [(1, None, 200, body) for body in bodies] + [
        (1, None, 503, "<html>"),
        (1, None, None, bodies[0]),
    ]


def _generate_series_points(rng: random.Random, series_ids: list[str]) -> list[tuple]:
    periods = [f"M{month:02}" for month in range(1, 14)] + ["M00", "M7", "Q01"]
    rows = []
    for index, series_id in enumerate(series_ids):
        is_complete = index % 3 == 0
        values = (
            [4, 6, 6.01, 7.99]
            if is_complete
            else [4, 4, 6, 6, 6.01, 7.99, 32.3, 0, -4, None, None]
        )
        for year in (2009, 2018, 2019, 2020):
            for period in periods:
                for _ in range(
                    rng.choice([1, 1, 2, 3] if is_complete else [0, 1, 1, 2, 3])
                ):
                    rows.append(
                        (
                            series_id,
                            year,
                            period,
                            None,
                            rng.choice(values),
                            timestamp_at(rng.choice([0, 1, 30])),
                        )
                    )
    # With 17 equal values and one on either side, those two are exactly three standard deviations from the mean.
    rows += [
        ("on the limit", 2020, "M01", None, value, timestamp_at(0))
        for value in [5.1] * 17 + [5.0, 5.2]
    ]
    return rows + [
        (series_ids[0], 2021, "M01", "January", 1000, timestamp_at(0)),
        ("lone", 2020, "M01", None, 1, timestamp_at(0)),
    ]


def _generate_cube_cells(rng: random.Random) -> list[tuple]:
    years = [
        "2019",
        "2019",
        "2020",
        "2020.0",
        " 2019",
        "2019*",
        "2019.5",
        "2009",
        "999999999999",
        "",
        None,
    ]
    values = [
        "32.3",
        "32.3",
        "8",
        " 0.5 ",
        "2.625",
        "0",
        "-1.5",
        "..",
        "NaN",
        "3,5",
        "1e3",
        "\t1",
        "",
        None,
    ]
    contents = [
        "Gross WAGES",
        "Lonn",
        "Employed",
        "Sysselsatte",
        "Wages per employed",
        "Hours",
        None,
    ]
    rows = []
    for area_id in (1, 2, 3, 6, 7, 11, 99):
        for _ in range(150):
            dataset = rng.choice(["wages", "wages", "employment"])
            rows.append(
                (
                    area_id,
                    dataset,
                    None,
                    None,
                    rng.choice(INDUSTRY_LABELS),
                    rng.choice(contents),
                )
            )
        for sex in ["All persons"] * 10 + ["Men", None]:
            rows.append(
                (area_id, "unemployment", sex, "15 to 74", None, "Jobless rate")
            )
    return [
        (*row, rng.choice(years), rng.choice(values), timestamp_at(rng.choice([0, 1])))
        for row in rows
    ]


def build_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    series_specs = [
        ("unemployment", "Total", "percent"),
        ("unemployment", "Total", "percent"),
        ("youth_unemployment", "Total", "percent"),
        ("employment", "Technology", "thousands"),
        ("wages", "Technology", "USD_hourly"),
        ("wages", "Freight", "NLK_monthly"),
        ("wages", "Mining", "NLK_weekly"),
    ]
    catalog = [
        (f"S{area_id}-{n}", area_id, measure, "00", industry, unit)
        for area_id in (1, 2, 11, 99)
        for n, (measure, industry, unit) in enumerate(series_specs)
    ]
    series_ids = [row[0] for row in catalog] + ["uncatalogued"]
    responses = [("cube", *row) for row in _generate_cube_responses(rng)]
    responses += [
        ("series", *row) for row in _generate_series_responses(rng, series_ids)
    ]

    rates = _generate_panel(
        rng, [4, 8, 4.01, 4.1, 3.25, 6.4, 0.02, 0, None, 1000], [None]
    )
    wages = _generate_panel(
        rng,
        [40000, 80000, 40002, 50000, 50000.01, 41000, 600000, 0, -5, None],
        INDUSTRIES,
    )
    shares = _generate_panel(
        rng, [4.25, 4, 4.35, 4.1, 0.01, 0, None, None, 1000], INDUSTRIES
    )
    local_wages = [None, 25.125, -25.125, "9999999999.9949", "9999999999.9950"]
    units = ["USD_hourly", "", "a rather long unit"]
    counts = [None, 0, 875, 1000.5, 28700, -3.5]
    return {
        "responses": [
            (
                response_id,
                feed,
                area_id,
                dataset,
                timestamp_at(rng.choice([0, 1, 1, 30, 400])),
                status,
                body,
            )
            for response_id, (feed, area_id, dataset, status, body) in enumerate(
                responses, 1
            )
        ],
        "series_points": _generate_series_points(rng, series_ids),
        "series_catalog": catalog,
        "cube_cells": _generate_cube_cells(rng),
        "unemployment_panel": [(area, year, rate) for area, year, _, rate in rates],
        "wage_panel": [
            (a, y, "00", i, rng.choice(local_wages), rng.choice(units), wage)
            for a, y, i, wage in wages
        ],
        "employment_panel": [
            (a, y, "00", i, rng.choice(counts), share) for a, y, i, share in shares
        ],
        "areas": _build_areas(),
        "workforce_totals": [
            (area_id, year, rng.choice([700, 700, 0.8, 0]))
            for area_id in range(1, 13)
            for year in range(2019, 2023)
        ],
        "ppp_factors": [
            ("Norland", 2019, 8),
            ("Norland", 2020, 0),
            ("Norland", 2023, 11.21),
            ("Sudria", 2019, 1),
        ],
        "industries": [
            (1, "Total", "00-99", "00", 'All; "everything"\ntogether'),
            (2, "Technology", "J", "51", ""),
            (4, "Freight", None, "171-174,180-183", None),
            (3, "Freight", "H", None, None),
        ],
        "industry_labels": [
            ("Total industry", "Total"),
            ("Information", "Technology"),
            ("Frakt", "Freight"),
            ("Frakt os", "Other"),
            ("IT", "Technology"),
        ],
    }
