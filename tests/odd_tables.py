"""Generate small synthetic raw tables by sampling each column from a few values, many of them malformed.

The low cardinality makes ties, duplicates, null keys and empty groups common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_raw_file, make_code_map_rows, create_raw_table

_DAYS = [
    date(2025, 7, 2) - timedelta(age)
    for age in (0, 2, 3, 9, 10, 16, 17, 24, 31, 32, 33, 39, 62, 63, 183, 548)
]
_DAY_FIRST_DATES = [f"{day.day}/{day.month}/{day.year}" for day in _DAYS] + [
    f"{day:%d/%m/%Y}" for day in _DAYS
]
_ISO_DATES = [day.isoformat() for day in _DAYS]
_EDGE_CASE_DATES = [
    "31/12/9999",
    "9999-12-31",
    "31/02/2025",
    "00/00/0000",
    " 2025-6-1",
    " 01/06/2025 ",
    "6/13/2025",
]
_EDGE_CASE_DATES += ["2025-6", "1/6/2025 1:2:3", "2025-06-01 23:59:59", ""]
_DATES = _DAY_FIRST_DATES + _ISO_DATES[:6] + _EDGE_CASE_DATES
_AMOUNTS = [-1.0, 0.0, 1.0, 2.0, 2.0, 4.0, 5.0, 8.0, 1024.0]
_NUMERIC_STRINGS = ["1", "2", " 4 ", "8.0", "1,024", "5E5", "0", "-2", "2.5", "", "x"]
_SLUGS = [
    "tin",
    "TIN",
    "lpg",
    "brent-crude-oil",
    "crb",
    "baltic",
    "BAID",
    "épeautre",
    " tin",
    "",
]
_PERIODS = ["202411", "202412", "202501", "202504", "202513", "2025", "2025-6", ""]
_LOAD_TIMESTAMPS = [
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2025, 6, 1),
]

_FEEDS = {
    "price_bars": ["commodity", "commodity", "digital", "spot"],
    "freight_quotes": ["dirty", "clean", "index", "index"],
    "forecast_sheets": ["commodity", "digital", "freight"],
    "news_stories": ["historic", "recent", "mining"],
    "market_notes": ["commodity", "digital", "agri", "freight"],
    "supply_reports": ["agri", "oil", "industrial"],
    "geo_events": ["live", "archive"],
}

_COLUMN_VALUES = {
    "price_bars": {
        "symbol": ["A", "a", ""],
        "date": _DATES,
        "commodity": ["tin", "TIN", "rice"],
        **dict.fromkeys(["open", "high", "low", "close", "value"], _AMOUNTS),
        "product": ["P"],
        "duoarea": ["RGC", "rgc"],
        "period": _PERIODS + ["2025-06-15"],
    },
    "freight_quotes": {
        "symbol": ["A", "BAID"],
        "date": _DATES,
        "commodity": ["baltic", "baltic", "Baltic", "contain", "Baltic Dirty Tanker"],
        **dict.fromkeys(["price", "open", "close"], _NUMERIC_STRINGS),
    },
    "forecast_sheets": {
        "symbol": ["A", ""],
        "name": ["Baltic Dry", "tin", "zinc", ""],
        **dict.fromkeys(
            ["last", "forecast1", "forecast4", "forecast4_perc_change"], _AMOUNTS
        ),
        **dict.fromkeys(["forecastdate1", "forecastdate2", "forecastdate4"], _DATES),
    },
    "news_stories": {
        "commodity": _SLUGS,
        "title": ["", "t"],
        "date": _DATES,
        "tag": ["NEUTRAL", "NEUTRAL", "neutral", ""],
        "country": ["Aland", "aland", ""],
        "symbol": ["A"],
        **dict.fromkeys(["importance", "confidence"], _NUMERIC_STRINGS),
    },
    "market_notes": {
        "date": _DATES,
        "commodity": _SLUGS,
        "opinion": ["", "o"],
        "reasons": ["r"],
    },
    "customs_lines": {
        "year": ["2024", "2024", " 2025", "2025", "9999", "0", "2024.0"],
        "month": ["1", "01", "2", "+3", "12", "13"],
        "category": ["rice", "Rice", ""],
        "customsitem_8_digits": ["1234567", "01234567", "7654321", "123456789", ""],
        "origin_country": ["NA", "AA", "Aland", ""],
        "quantity_measurementunitname": ["kg", "l"],
        **dict.fromkeys(["quantity", "vat"], _NUMERIC_STRINGS),
        "currencyamount": ["1", " 2.5", "3e2", "0"],
    },
    "trade_exports": {
        "refperiodid": [20250101, 20250230, 2025],
        "refyear": [2024, 2025],
        "refmonth": [1, 3, 4, 7, 10, 12, 52],
        "period": _PERIODS,
        **dict.fromkeys(["reportercode", "partnercode"], [0, 1, 2, 3, 4]),
        "cmdcode": [71310, 270900, 270900, 100199, 10019900, -5],
        "isaggregate": [False, False, True],
        **dict.fromkeys(["netwgt", "primaryvalue"], _AMOUNTS),
    },
    "trade_releases": {
        "period": _PERIODS,
        "reportercode": [1, 2, 9],
        "totalrecords": [-1, 0, 1, 8],
        "prev_periods": [202412, 202413, 2024],
        "isextendedmotcode": [True, False],
        "lastreleased": [
            "2025-06-01T01:02:03.5-08:00",
            "2025-06-01T01:02:03Z",
            "2025-06-01T01:02",
            *_EDGE_CASE_DATES,
        ],
    },
    "supply_reports": {
        "date": _DAY_FIRST_DATES[::5] + _ISO_DATES[::5] + _EDGE_CASE_DATES,
        "commodity_code": [1],
        "commodity_description": ["Rice", "Wild Rice", "Crude Oil", "Steel"],
        "country_name": ["Aland"],
        "unit_id": [9, 10],
        "unit_description": [
            "Thousand Barrels per day (kb/d)",
            "Thousand Barrels per day",
            "Tons",
        ],
        "attribute_description": [
            "Total Supply",
            "Production",
            "Domestic Consumption",
            "Ending Stocks",
        ],
        "month": [1, 13],
        "calendar_year": [2025],
        "value": _AMOUNTS,
        "energy_product": ["CRUDEOIL", "LPG", "TAR"],
        "ref_area": ["AA"],
        "flow_breakdown": [
            "INDPROD",
            "REFGROUT",
            "STOCKCH",
            "TOTDEMO",
            "OSOURCES",
            "TOTEXPSB",
        ],
        "unit_measure": ["KBD", "KBD", "KL"],
        "obs_value": _NUMERIC_STRINGS,
        "category": ["Cement Production", "Steel Production", "steel production"],
    },
    "geo_events": {
        "date": _ISO_DATES + _EDGE_CASE_DATES,
        **dict.fromkeys(
            ["subject", "object"], ["A", "a", "Z", "é", "Ａ", "\U0001d400", ""]
        ),
        **dict.fromkeys(["category", "cluster_all"], ["1", "01", ""]),
        **dict.fromkeys(["location_country", "subject_country"], ["NA", "AA", ""]),
        **dict.fromkeys(
            ["location_country_name", "location_country_region"], ["Aland", "aland", ""]
        ),
        **dict.fromkeys(
            ["loc_lat", "loc_lon"], ["-0.5", "-0", "90", "90.5", "-180", "12,5"]
        ),
        "event_count": _NUMERIC_STRINGS,
    },
    "commodity_crosswalk": {
        "mapped_commodity_name": ["Tin", "Crude Oil (WTI)"],
        "hs_code": ["071310", "71310", "1", "x"],
        "news_commodity": ["Tin", "LPG", "Zinc", ""],
        "price_commodity": ["tin", "rice", "zinc"],
        "supply_commodity": ["Rice", "Unknown", "Zinc"],
    },
}

_CODE_MAP_ROWS = make_code_map_rows(
    price_name={"Tin": "Tin", "Solder": "tin", "Zinc": "zinc"},
    category={"rice": "Rice"},
    hs8={"1234567": "Tin", "01234567": "Zinc", "07654321": "Peas"},
    hs6={"071310": "Peas", "270900": "Crude Oil", "100199": "Brent"},
    country={"AA": "Aland"},
    oil_product={"CRUDEOIL": "Crude Oil", "LPG": "LPG"},
    oil_flow={"INDPROD": "Production", "REFGROUT": "Production"},
    agri_group={"Rice": "Rice"},
    supply_equals={"Steel": "Metals"},
    supply_contains={"Rice": "Rice", "e": "Other"},
    supply_universe={"Rice": "Rice", "Zinc": "Zinc"},
    weight_dry={"Rice": 0.5, "Tin": None},
    weight_dirty={"Rice": 0.25, "Crude Oil": 1.0},
    weight_container={"Zinc": 0.0},
)

_ROW_COUNTS = {
    "commodity_crosswalk": 15,
    "trade_releases": 30,
    "forecast_sheets": 60,
    "market_notes": 120,
}


def write_edge_case_tables(data_dir: Path, seed: int, num_rows: int = 600) -> None:
    """Write all raw tables to `data_dir`, sampling up to `num_rows` rows per fact table and adding 20% duplicates."""
    rng = random.Random(seed)
    for name, columns in _COLUMN_VALUES.items():
        choices = {column: [None, *values] for column, values in columns.items()}
        choices |= {"feed": _FEEDS.get(name, [None]), "loaded_at": _LOAD_TIMESTAMPS}
        sample_size = min(num_rows, _ROW_COUNTS.get(name, num_rows))
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(sample_size)
        ]
        append_raw_file(
            data_dir, name, create_raw_table(name, rows + rows[: sample_size // 5])
        )
    append_raw_file(
        data_dir, "code_maps", create_raw_table("code_maps", _CODE_MAP_ROWS)
    )
