"""Web service endpoints used by audits and pick lists."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from rosterlens.schema import (
    AUDITED_CATEGORY,
    COURSE_HEADERS,
    COURSE_SERVICE,
    REQUIRED_HEADERS,
    TIMETABLE_HEADERS,
    TIMETABLE_SERVICE,
)

DEFAULT_LANG = "cs"


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's ``path``, ``target`` query parameter name and the CSV ``headers`` to read.

    Endpoints without a target parameter return university-wide data. Only ``yearly`` endpoints
    accept a year and a language, and only ``personal`` endpoints require the user's identity.
    """

    path: str
    target: str | None
    headers: tuple[str, ...]
    required: tuple[str, ...] = ("katedra", "zkratka", "rok")
    fixed: Mapping[str, str] = field(default_factory=dict)
    yearly: bool = True
    personal: bool = False

    def query(self, target: str, year: str | None, lang: str) -> dict[str, str]:
        """Build the query parameters to request the target's data as UTF-8 CSV."""
        params = {self.target: target} | (
            {"rok": year, "lang": lang} if self.yearly else {}
        )
        non_null_params = {
            name: value for name, value in params.items() if None not in (name, value)
        }
        return {
            "outputFormat": "CSV",
            "outputFormatEncoding": "utf-8",
            **self.fixed,
            **non_null_params,
        }


# These paths, parameter names and headers are defined by the web service.
_REGULAR_EVENT_PARAMS = {
    "semestr": "%",
    "jenRozvrhoveAkce": "true",
    "jenBudouciAkce": "false",
    "vsechnyAkce": "false",
    "vsechnyCasyKonani": "false",
}
_ALL_COURSES_PARAMS = {"jenNabizeneECTSPrijezdy": "false"}

_DEPARTMENT_TIMETABLE = Endpoint(
    "/rozvrhy/getRozvrhByKatedra",
    "katedra",
    TIMETABLE_HEADERS,
    required=("katedra", "predmet", "rok"),
    fixed=_REGULAR_EVENT_PARAMS,
    personal=True,
)
_DEPARTMENT_COURSES = Endpoint(
    "/predmety/getPredmetyByKatedraFullInfo",
    "katedra",
    COURSE_HEADERS,
    fixed=_ALL_COURSES_PARAMS,
)
_WORKPLACES = Endpoint(
    "/ciselniky/getSeznamPracovist",
    None,
    ("zkratka", "typPracoviste", "nadrazenePracoviste"),
    required=("zkratka", "typPracoviste"),
    fixed={"typPracoviste": "%", "zkratka": "%", "nadrazenePracoviste": "%"},
    yearly=False,
)

TIMETABLE_ENDPOINTS = {
    "timetable_by_department": _DEPARTMENT_TIMETABLE,
    "timetable_by_teacher": replace(
        _DEPARTMENT_TIMETABLE, path="/rozvrhy/getRozvrhByUcitel", target="ucitIdno"
    ),
}
COURSE_ENDPOINTS = {
    "courses_by_department": _DEPARTMENT_COURSES,
    "courses_by_faculty": replace(
        _DEPARTMENT_COURSES,
        path="/predmety/getPredmetyByFakultaFullInfo",
        target="fakulta",
    ),
    "courses_by_branch": Endpoint(
        "/predmety/getPredmetyByOborFullInfo",
        "oborIdno",
        COURSE_HEADERS,
        fixed={"vyznamPredmetu": AUDITED_CATEGORY},
    ),
}
LIST_ENDPOINTS = {
    "all_workplaces": _WORKPLACES,
    "all_teachers": Endpoint(
        "/ciselniky/getCiselnik",
        None,
        ("key", "nazev"),
        required=("key", "nazev"),
        fixed={"domena": "UCITELE"},
        yearly=False,
    ),
    "all_programmes": Endpoint(
        "/programy/getStudijniProgramy",
        None,
        ("stprIdno", "nazev", "nazevAn", "typ", "forma", "fakulta", "kod"),
        required=("stprIdno",),
        fixed={"pouzePlatne": "true"},
    ),
}
ENDPOINTS = {
    **TIMETABLE_ENDPOINTS,
    **COURSE_ENDPOINTS,
    **LIST_ENDPOINTS,
    "courses_by_teacher": Endpoint(
        "/predmety/getPredmetyByUcitel",
        "ucitIdno",
        (
            "zkratka",
            "nazev",
            "katedra",
            "rok",
            "garant",
            "prednasejici",
            "cvicici",
            "seminarici",
        ),
        fixed={"jenCoMajiVyuku": "true"},
    ),
    "branches_by_programme": Endpoint(
        "/programy/getOboryStudijnihoProgramu",
        "stprIdno",
        ("oborIdno",),
        required=("oborIdno",),
    ),
    "departments_by_faculty": replace(
        _WORKPLACES,
        target="nadrazenePracoviste",
        fixed={"typPracoviste": "K", "zkratka": "%"},
    ),
    # Bulk loads use the service names of stored responses and likewise require fewer headers.
    TIMETABLE_SERVICE: replace(_DEPARTMENT_TIMETABLE, required=REQUIRED_HEADERS),
    COURSE_SERVICE: replace(_DEPARTMENT_COURSES, required=REQUIRED_HEADERS),
}
