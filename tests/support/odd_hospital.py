"""Generator for a small hospital dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed times, dates and log lines are intentional.
Values are sampled from small pools so that ties, duplicates, nulls and orphaned keys are common.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from random import Random

from chartspark.sources import schemas
from tests.support.tables import CANCELLED, HELD

_TEXTS = [
    "",
    "  ",
    "-",
    " - ",
    "\t",
    "Demam, sesak\nmemburuk. Infus.",
    'kata "jum\'at" \\N, lalu\r\nmenggigil',
    " é😀\uffee ",
    "\u212aulit demam2 DEMAM",
    "a; b",
]
_TIMES = "8:30|08:30| 09:05:07 |10:00|08.30|| |24:00|7:5|8:30\n|٨:٣٠".split("|")
_DAYS = [
    date(2025, 6, 1) + timedelta(days) for days in (0, 0, 1, 3, 7, 8, 30, 31, 32)
] + [
    date(2024, 9, 1),
    date(2025, 12, 31),
    date(2026, 3, 1),
    date(2026, 5, 5),
    date(2026, 9, 24),
    date(2026, 10, 2),
]
_MOMENTS = [
    datetime(2026, 8, 1),
    datetime(2026, 8, 31, 23, 59, 59, 999999),
    datetime(2026, 9, 1),
]
_NAMES = [
    "Ani Wiralok",
    "ANI  WIRALOK ",
    "Anni Wirálok",
    "Annie Wirálo",
    "Budi Wiralok",
    "wiralok",
    "Bud",
    "Budi",
    "Budii",
    "O'Ne\\il 100%",
    "Éko_Sari",
    "",
]
_PATIENTS = [99999, 99999, 99999, 0, 1, 2, 3]
_VISIT_IDS = [-5, 0, 552, 2**62 + 1, *range(100, 180)]
_ENTRY_KINDS = (
    "complaint note review vitals diagnosis prescription procedure appointment surgery"
    " radiotherapy dialysis nutrition past_medical allergy imaging"
).split()
_ENDPOINTS = (
    "history/get history/get history/get history/get extract/get catalog/list registration/get"
    " settings/list settings/get settings/insert settings/insert settings/update settings/update"
    " settings/delete History/get"
).split()
_DATE_TEXTS = [
    *[""] * 8,
    "2025-06-01",
    "2025-06-04",
    "2025-07-02",
    "2025-02-30",
    "2025-06-01\n",
]
_LOG_LINES = [
    "[2026-09-07T02:00:00.000Z] [INFO] answered history/get in 12 ms, trace 1",
    "[2026-09-07T03:00:00.000Z] [ERROR]  padded ",
    "[2026-09-07T03:00:00.001Z] [WARN] saw [ERROR] é😀",
    "[2026-09-07T02:09:59.999Z] [ERROR] ",
    "[2026-09-07T02:10:00.000Z] [ERROR]",
    "[2026-09-07T02:30:00.000Z] no level",
    "[2026-02-30T02:30:00.000Z] [ERROR] impossible day",
    "[2026-09-07T02:30:60.000Z] [INFO] impossible second",
    " [2026-09-07T02:30:00.000Z] [INFO] indented",
    "[2026-09-07T02:30",
    "    at call (D:\\app\\main.js:1)",
    "two\r\nlines",
    "",
]

_VALUES_BY_TYPE = {
    schemas.TEXT: _TEXTS,
    schemas.ID: list(range(12)),
    schemas.INTEGER: [-1, 0, 1, 2, 3, 5, 14],
    schemas.BOOLEAN: [False, False, True],
    schemas.DATE: _DAYS,
    schemas.AMOUNT: [
        Decimal(n) for n in ("0.00", "-1.50", "20.00", "9999999999999999.99")
    ],
    schemas.TIMESTAMP_NTZ: _MOMENTS,
}
_VALUES_BY_COLUMN = {
    "mrn": _PATIENTS,
    "visit_id": [*_VISIT_IDS[:30], *_VISIT_IDS[:8], 9],
    "registration_id": list(range(-2, 42)),
    "registration_no": [f"R{n}" for n in range(30)],
    "guest_id": [1, 2, 3],
    "item_id": [1, 2, 3],
    "is_deleted": [*[False] * 5, True],
    "full_name": _NAMES,
    "patient_name": _NAMES,
    "date_of_birth": [
        date(1900, 1, 1),
        date(1949, 1, 1),
        date(1949, 1, 1),
        date(1980, 5, 3),
    ],
    "date_of_death": [None, None, None, date(2025, 6, 9)],
    "department_id": [
        "INPATIENT",
        "INPATIENT",
        "INPATIENT",
        "EMERGENCY",
        "inpatient",
        "UNKNOWN",
    ],
    "service_unit_name": ["Bangsal A", "Bangsal B", "UNKNOWN"],
    "class_name": ["Utama", "Non Kelas", "utama "],
    "gc_visit_status": [*[HELD] * 8, CANCELLED],
    "business_partner_name": [
        "BPJS KESEHATAN",
        "cabang bpjs kesehatan 2",
        "BPJS",
        "PT Lain",
    ],
    "customer_type": ["BPJS", "bpjs ", " BPJS", "Pribadi"],
    "gc_patient_note_type": ["X011^007", "X011^001"],
    "gc_note_type": [None, None, None, ""],
    "void_reason": [None, None, None, ""],
    "gc_paramedic_master_type": ["X019^001", "X019^002"],
    "gc_diagnose_type": ["X029^000", "X029^001", "X029^001"],
    "diagnose_name": [*_TEXTS[:8], "Kencing manis", "Tekanan darah tinggi"],
    "age_in_year": [-1, 0, 17, 18, 18, 45, 120],
    "gc_appointment_status": ["0278^001", "0278^004", *["0278^002"] * 4],
    "gc_value_type": ["X103^001", "X103^002"],
    "gc_item_type": ["X001^002", "X001^009", "X001^010"],
    "gc_lab_test_result_type": ["NUMERIC", "Numeric ", " NUMERIC", "TEXT"],
    "allergen": ["Amox", " AMOX ", "xisilin", "am", "a_o", "", "-", "udang"],
    "drug_name": ["Amoxisilin", "A_oksi", "Parasetamol"],
    "medication_line": ["Parasetamol + AMOXISILIN", "Udang"],
    "vital_sign_label": ["Nadi", "Suhu", "SpO2", "Berat Badan", "Berat Badan", "nadi"],
    "vital_sign_value": "80| 36,5 |70.25|60|1.234|1234567|80\n||  |baik".split("|"),
    "fraction_name": ["Hb", "hb", "Hb "],
    "result_flag": ["N", "n ", " N", "", "H", "HH"],
    "metric_unit": ["g/dL", "MG/DL", "/dl ", ""],
    "healthcare_id": ["001", "001", "002", " ", ""],
    "parameter_code": ["A", "A", "a", "B", "A ", ""],
    "parameter_codes": [[], [None], ["B", "A", "A", None, "Z"], ["", "a"]],
    "item_type": ["obat", "\tGIZI\n", "lab", "", " ", "obat\u00a0", "lain"],
    "date_from": _DATE_TEXTS,
    "date_to": _DATE_TEXTS,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def make_row(relation: str, **overrides) -> dict:
        return {
            c.name: sample_value(c.name, c.dataType)
            for c in schemas.RELATION_SCHEMAS[relation]
        } | overrides

    def sample_value(column: str, data_type):
        if data_type != schemas.TIMESTAMP_NTZ and rng.random() < 0.1:
            return None
        is_time_of_day = column.endswith("_time") and column != "meal_time"
        return rng.choice(
            _TIMES
            if is_time_of_day
            else _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[data_type]
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_api_request(request_id: int) -> dict:
        search_terms = "wiralok| ANI |%|_|a%lok|n_i|\\|e\\i|éko_|no one| ".split("|")
        return make_row(
            "api_requests",
            request_id=request_id,
            endpoint=rng.choice(_ENDPOINTS),
            mrn=rng.choice([*_PATIENTS, *[None] * 7, 0, 5]),
            patient_name=rng.choice([*search_terms, None]),
        )

    line_kinds = [
        "review",
        "vitals",
        "vitals",
        "vitals",
        "nutrition",
        "imaging",
        "note",
    ]
    rotated_log = "api.err-20260905T000000.000.log"
    log_files = ["api.out.log", "api.err.log", "mcp.err.log", rotated_log, "a b+%"]
    tables = {
        "persons": [
            make_row("persons", kind=kind, person_id=person_id, full_name=name)
            for kind, names in (("patient", _NAMES), ("guest", [None, *_NAMES]))
            for person_id, name in zip((99999, *range(24)), cycle(names))
        ],
        "registrations": [
            make_row("registrations", registration_id=n, registration_no=f"R{n % 35}")
            for n in range(-2, 40)
        ],
        "visits": [make_row("visits", visit_id=visit_id) for visit_id in _VISIT_IDS],
        "chart_entries": add_duplicates(
            [
                make_row("chart_entries", kind=kind, entry_id=entry_id)
                for kind in _ENTRY_KINDS
                for entry_id in range(20 if kind == "complaint" else 60)
            ]
        ),
        "detail_lines": add_duplicates(
            [
                make_row(
                    "detail_lines",
                    kind=rng.choice(line_kinds),
                    parent_id=rng.randrange(65),
                )
                for _ in range(900)
            ]
        ),
        "exam_orders": add_duplicates(
            [
                make_row("exam_orders", kind=kind, transaction_id=rng.randrange(14))
                for kind in rng.choices(["lab", "lab", "imaging", "lab "], k=160)
            ]
        ),
        "lab_results": add_duplicates(
            [
                make_row("lab_results", charge_transaction_id=rng.randrange(-1, 12))
                for _ in range(120)
            ]
        ),
        "imaging_headers": add_duplicates(
            [make_row("imaging_headers", result_id=n) for n in range(40)]
        ),
        "item_master": [
            make_row("item_master", item_id=item_id) for item_id in range(2, 20)
        ],
        "setting_parameters": [
            make_row("setting_parameters", healthcare_id=facility, parameter_code=code)
            for facility in ("001", " ", "", "003")
            for code in ("A", "B", "")
        ],
        "api_requests": [make_api_request(request_id) for request_id in range(450)],
        "service_logs": [
            {
                "host_name": h,
                "file_name": f,
                "line_no": n,
                "line_text": rng.choice(_LOG_LINES),
            }
            for h in ("gw1", "gw 2+é")
            for f in log_files
            for n in rng.sample(range(1, 200), rng.choice([1, 20, 70]))
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
