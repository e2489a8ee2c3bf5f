"""Generate small random tables with frequent edge-case values and key collisions.

All data is synthetic, including the corrupted response bodies, files and sign-in payloads.
"""

import base64
from random import Random

from rosterlens.rules.audit import RULES
from rosterlens.schema import (
    ROLES,
    SEARCH_TYPES,
    SERVICE_HEADERS,
    STAFF_LISTS,
    column_name,
)
from tests.support import at, make_csv_body, encode_sign_in, make_workbook

YEARS = ["2023", "2024"], ["2021", "2022", "02024", " 2024", "", "x/..", None]
DEPARTMENTS = ["KA", "KB", "KČ", "KD"], ["ka", "KA/0", "KA ", "", "../K", None]
FACULTIES = ["F1", "F2"], ["U", "", None]
CODES = (
    ["0101", "101", "AB", "ABC", "AČC", "B1", "B2", "C1", "C2", "D1", "D2", "E"],
    ["ab", " AB ", "0/101", "AC", "ačc", "BA", "Ａ", "𝛑", "ZZZ", "", None],
)
TEACHERS = (
    ["1", "2", "3", "4", "5", "10", "4294967301"],
    [
        "+3",
        "-4",
        "007",
        "\u00a02",
        "3\t",
        "\u20285\u0085",
        "x",
        "",
        " ",
        "2.0",
        "1;2",
        "٣",
        "1 2",
    ]
    + [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 25 + "1",
    ],
)
HOURS = ["0", "0", "1", "2"], [
    "1,5",
    "2,2",
    "0,0",
    "0,x",
    "0,5",
    " 2 ",
    "1.5",
    "-1",
    "",
    None,
]
UNITS = ["HOD/TYD", "HOD/TYD", "HOD/SEM"], ["TYD/SEM", "hod/tyd", "", None]
NAMES = (
    ["'A'", "'B, Ph.D.'", "'A', 'B, Ph.D.'"],
    ["  'D'Arcy', '', 'C' ", "''A''", "A", "'Š', 'λ'", " ", "", None],
)
TEXTS = (
    ["Úvod", "Žluťoučký kůň"],
    ['a "b"; c', "=1+1", "x\ny", "x\r\ny\r", " pad ", '"', "\\"]
    + ["𝛑 → ∞", "e\u0301", "<&>", "", None],
)
TYPES = ["Př", "Cv", "Se"], ["Zk", "PŘ", "Cv ", "Pr\u030c", "", None]
FIRST_DATES = (
    ["2.10.2023", "9.10.2023", "23.9.2024", "30.09.2024", "1.10.2024"],
    [
        "31.7.2024",
        "1.8.2024",
        "29.2.2023",
        "29.12.1969",
        " 2.10.2023",
        "2024-9-23",
        "",
        None,
    ],
)
LAST_DATES = (
    ["18.12.2023", "30.9.2024", "16.12.2024"],
    [
        "2.10.2024",
        "3.10.2024",
        "24.9.2025",
        "9.2.1970",
        "1.1.0000",
        "16.12.2024\n",
        "",
        None,
    ],
)
STARTS = ["08:00", "09:00", "09:50", "11:00"], ["00:00", "9:00", "09.00", "", None]
ENDS = ["09:50", "10:50", "12:50"], ["00:00", "23:59", "24:00", "10:60", "", None]
HEADCOUNTS = ["12", "20", "45", "90"], [
    "0",
    "-1",
    " 30 ",
    "7+",
    " ",
    "9" * 18,
    "",
    None,
]
FLAGS = ["ANO", "NE"], ["ano", "", None]

MALFORMED_SIGN_INS = [
    None,
    "",
    "%%%",
    encode_sign_in("ann")[:20],
    encode_sign_in("ann").removesuffix("="),
    *(encode_sign_in(name) for name in ["", None, 7, ["ann"], {"a": 1}]),
    *(
        base64.b64encode(document).decode()
        for document in [
            b'{"userInfo": []}',
            b'{"userInfo": {"userName": "ann"}}',
            b'{"userInfo": [{"userName": "\xff"}]}',
            b'{"userInfo": [{"userName": "ann"}]} x',
            b"{'userInfo': [{'userName': 'ann'}]}",
        ]
    ),
]


class MessyDataGenerator(Random):
    def pick(self, value_pools):
        typical_values, edge_cases = value_pools
        return self.choice(edge_cases if self.random() < 0.15 else typical_values)

    def some(self, value_pools, max_count):
        return [self.pick(value_pools) for _ in range(self.randint(0, max_count))]

    def ids(self):
        joined_ids = self.pick(([", "], [",", " , "])).join(self.some(TEACHERS, 3))
        return self.pick(([joined_ids], [joined_ids, "?", None]))

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 8)

    def key(self, code_column="zkratka"):
        return {
            "rok": self.pick(YEARS),
            "katedra": self.pick(DEPARTMENTS),
            code_column: self.pick(CODES),
        }

    def course(self):
        return {
            **self.key(),
            **{
                name: self.pick(TEXTS)
                for name in ("nazev", "nazev_dlouhy", "prehled_latky")
            },
            **{
                name: self.ids()
                for name in (*STAFF_LISTS.values(), "hod_za_sem_komb_forma")
            },
            **{
                name: self.pick(NAMES)
                for name in ("garanti", *(role.names for role in ROLES))
            },
            **{role.quantity: self.pick(HOURS) for role in ROLES},
            **{role.unit: self.pick(UNITS) for role in ROLES},
            "semestr": "ZS",
        }

    def courses(self, count):
        rows = [self.course() for _ in range(count)]
        overrides = [
            {"semestr": "LS"},
            {"literatura": "x" * 40_000},
            {"cvicici_ucit_idno": "2,1"},
        ]
        near_duplicates = [
            row | self.choice(overrides) for row in self.sample(rows, count // 5)
        ]
        return self.with_copies(rows + near_duplicates)

    def event(self, ids):
        return {
            **self.key("predmet"),
            "roak_idno": self.pick(
                ([str(self.randrange(ids))], ["007", " 7", "x", "", None])
            ),
            "nazev": self.pick(TEXTS),
            "poznamka_rozvrhare": self.pick(TEXTS),
            "semestr": self.choice(["ZS", "LS"]),
            "typ_akce_zkr": self.pick(TYPES),
            "vsichni_ucitele_ucit_idno": self.ids(),
            "ucit_idno_ucitel": self.ids(),
            "datum_od": self.pick(FIRST_DATES),
            "datum_do": self.pick(LAST_DATES),
            "hodina_skut_od": self.pick(STARTS),
            "hodina_skut_do": self.pick(ENDS),
            "tyden_zkr": self.pick((["K", "L", "S"], ["J", "l", None])),
            "pocet_vyuc_hodin": self.pick(HOURS),
            "budova": self.pick((["A"], ["B", "", None])),
            "mistnost": self.pick((["1.01", "2.01"], ["", None])),
            "grup_idno": self.pick((["", None], [str(self.randrange(12))])),
            "kapacita_mistnosti": self.pick(HEADCOUNTS),
            "plan_obsazeni": self.pick(HEADCOUNTS),
            "obsazeni": self.pick(HEADCOUNTS),
            "fetched_at": at(self.randrange(3)),
        }

    def events(self, count):
        return self.with_copies([self.event(count // 2 + 1) for _ in range(count)])

    def records(self, service):
        """Return headers and records, simulating schema drift (reordered, missing or extra columns)."""
        headers = [
            h for h in (*SERVICE_HEADERS[service], "priznak") if self.random() < 0.98
        ]
        if self.random() < 0.3:
            self.shuffle(headers)
        count = self.pick(([12, 25], [0]))
        return headers, (
            self.events(count) if service == "rozvrhy" else self.courses(count)
        )

    def body(self, service):
        body = make_csv_body(
            *self.records(service), self.choice(["\n", "\r\n", "\n\r\n"])
        )
        truncated = body[: self.randrange(len(body))]
        valid_bodies = [body, body.rstrip("\r\n"), "\ufeff" + body, "\ufeff\n" + body]
        malformed_bodies = [
            truncated,
            truncated,
            body + "x\n",
            body + '"',
            "<html>",
            "a;a",
            "\ufeff\r\n",
            "",
            None,
        ]
        return self.pick((valid_bodies, malformed_bodies))

    def response(self, response_id):
        service = self.choice(list(SERVICE_HEADERS))
        return {
            "response_id": response_id,
            "fetched_at": at(self.choice([0, 0.5, 5.99, 6, 30, -700])),
            "service": self.pick(([service], [service, service, "other"])),
            "katedra": self.pick((["KA", "KB", "KČ"], ["", "KD"])),
            "rok": self.pick((["2024", "2025"], ["2023", ""])),
            "http_status": self.pick(([200], [200, 500, None])),
            "body": self.body(service),
        }

    def export(self, workbook_id):
        """Generate a ``workbooks`` row plus a ``sheet`` key holding its cells (None if unreadable)."""
        service = self.choice(list(SERVICE_HEADERS))
        headers, records = self.records(service)
        rows = {1: headers, 2: []}
        for index, record in enumerate(records):
            values = (record.get(column_name(header)) for header in headers)
            rows[4 + index] = [
                int(v) if v in ("101", "2", "2024") else v for v in values
            ]
        valid_bytes = make_workbook(rows, shared=self.random() < 0.5)
        file_bytes = self.pick(
            (
                [valid_bytes],
                [b"", b"export failed", valid_bytes[: len(valid_bytes) // 2]],
            )
        )
        return {
            "workbook_id": workbook_id,
            "exported_at": at(self.randrange(2)),
            "service": service,
            "katedra": self.choice(["KA", "ka", "KB", "KČ", "KD", "KE", "KF", ""]),
            "file_bytes": file_bytes,
            "sheet": rows if file_bytes == valid_bytes else None,
        }

    def request(self, request_id):
        search_type = self.choice(SEARCH_TYPES)
        targets = {"Katedra": DEPARTMENTS, "Fakulta": FACULTIES}.get(
            search_type, TEACHERS
        )
        sign_in = encode_sign_in(
            self.pick(([f"user{self.randrange(25)}"], ["../x", "Šárka λ", "a" * 300]))
        )
        return {
            "request_id": request_id,
            "requested_at": at(24 * self.choice([-32, -31, 0, 0, 5])),
            "search_type": self.pick(
                ([search_type], [search_type, "katedra", "", None])
            ),
            "search_target": self.pick(([self.some(targets, 4)], [None])),
            "rok": self.pick(([2023, 2024, None], [1999, 2**31 - 1])),
            "file_format": self.pick(
                (["CSV", ".xlsx.", None], [" csv", "pdf", "", "..csv"])
            ),
            "wishes": self.pick(([self.some((list(RULES), ["x", None]), 5)], [None])),
            "user_info": self.pick(
                ([sign_in, f" {sign_in[:8]}\n{sign_in[8:]}"], MALFORMED_SIGN_INS)
            ),
        }

    def workplaces(self):
        units = """R:R:R F1:F:R F2:F:R F3:F: U:U:F1 KA:K:F1 KA:K:F2 KB:K:F2 KB:K:E KČ:K:U KD:K:KA
                   ka:K:F1 :K:F1 KB:O:KA O1:O:KD O2:O:O1 O3:O:O2 O4:O:O3 O2:O:O4 O4:O:F2 F2:K:F1"""
        rows = [unit.split(":") for unit in units.split()] + [
            ["KX", "K", None],
            ["KY", None, "F1"],
        ]
        columns = ["zkratka", "typ_pracoviste", "nadrazene_pracoviste"]
        return self.with_copies([dict(zip(columns, row)) for row in rows])

    def programme(self, programme_id):
        return {
            "stpr_idno": programme_id,
            **{name: self.pick(TEXTS) for name in ("nazev", "fakulta", "kod")},
            "nazev_an": self.choice(["Maths", " ", "", None]),
            "typ": self.pick((["Bakalářský"], ["Doktorský", None])),
            "forma": self.pick((["Prezenční"], ["", None])),
        }

    def study_plan(self, branch_id, courses):
        return [
            {
                "obor_idno": branch_id,
                "vyznam_predmetu": self.pick((["B"], ["A", "b", None])),
                **row,
            }
            for row in self.sample(courses, self.choice([0, 4, 25, 40, 40]))
        ]

    def teacher_course(self):
        flags = {
            name: self.pick(FLAGS)
            for name in ("garant", *(role.names for role in ROLES))
        }
        return {"ucit_idno": int(self.choice(TEACHERS[0])), **self.key(), **flags}


def generate_messy_tables(seed):
    generator = MessyDataGenerator(seed)
    courses = generator.courses(110)
    branches = dict(enumerate([1, 2, 2, 3, 3, 3, 4, 10, 7], 100))
    return {
        "courses": courses,
        "timetable": generator.events(450),
        "teachers": [
            {"ucit_idno": teacher_id, "nazev": generator.pick(TEXTS)}
            for teacher_id in (1, 2, 3, 5, 2**32 + 5)
        ],
        "workplaces": generator.workplaces(),
        "programmes": [
            generator.programme(programme_id) for programme_id in range(2, 30)
        ],
        "branches": [
            {"obor_idno": branch_id, "stpr_idno": programme_id}
            for branch_id, programme_id in branches.items()
        ],
        "branch_courses": [
            row
            for branch_id in [*branches, 9]
            for row in generator.study_plan(branch_id, courses)
        ],
        "teacher_courses": generator.with_copies(
            [generator.teacher_course() for _ in range(200)]
        ),
        "audit_requests": generator.with_copies(
            [generator.request(request_id) for request_id in range(90)]
        ),
        "responses": [
            generator.response(response_id)
            for response_id in generator.sample(range(100), 60)
        ],
        "workbooks": [generator.export(workbook_id) for workbook_id in range(28)],
    }
