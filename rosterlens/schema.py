"""Catalogue and timetable schemas, and the teaching roles that link them."""

import re
from collections.abc import Collection
from dataclasses import dataclass

# Timetable CSV headers, in the order the web service returns them.
TIMETABLE_HEADERS = tuple("""
    roakIdno nazev katedra predmet statut ucitIdno ucitIdno.ucitel jmeno.ucitel prijmeni.ucitel
    titulPred.ucitel titulZa.ucitel platnost.ucitel zamestnanec.ucitel podilNaVyuce.ucitel rok
    budova mistnost kapacitaMistnosti planObsazeni obsazeni typAkce typAkceZkr semestr platnost
    den denZkr vyucJazyk hodinaOd hodinaDo pocetVyucHodin hodinaSkutOd hodinaSkutDo tydenOd
    tydenDo tyden tydenZkr grupIdno jeNadrazena maNadrazenou kontakt krouzky casovaRada datum
    datumOd datumDo druhAkce vsichniUciteleUcitIdno vsichniUciteleJmenaTituly
    vsichniUciteleJmenaTitulySPodily vsichniUcitelePrijmeni referencedIdno poznamkaRozvrhare
    nekonaSe owner zakazaneAkce
    """.split())

# Catalogue CSV headers. Their order is also the sort order for a course's duplicate records.
COURSE_HEADERS = tuple("""
    katedra zkratka rok nazev nazevDlouhy garanti garantiSPodily garantiUcitIdno prednasejici
    prednasejiciUcitIdno cvicici cviciciUcitIdno seminarici seminariciUcitIdno jednotekPrednasek
    jednotkaPrednasky jednotekCviceni jednotkaCviceni jednotekSeminare jednotkaSeminare
    hodZaSemKombForma semestr pocetStudentu aSkut bSkut cSkut prehledLatky literatura
    """.split())


def column_name(header: str) -> str:
    """Convert a header to its column name, e.g. ``ucitIdno.ucitel`` to ``ucit_idno_ucitel``."""
    return re.sub(r"\.|(?=[A-Z])", "_", header).lower()


TIMETABLE_COLUMNS = tuple(map(column_name, TIMETABLE_HEADERS))
COURSE_COLUMNS = tuple(map(column_name, COURSE_HEADERS))

TIMETABLE_SERVICE = "rozvrhy"
COURSE_SERVICE = "predmety"
SERVICE_HEADERS = {TIMETABLE_SERVICE: TIMETABLE_HEADERS, COURSE_SERVICE: COURSE_HEADERS}


def service_headers(service: str, columns: Collection[str] | None = None) -> list[str]:
    """Return a service's CSV headers for the given table columns, or all headers by default."""
    return [
        h
        for h in SERVICE_HEADERS[service]
        if columns is None or column_name(h) in columns
    ]


# A response without these headers is not the requested table.
REQUIRED_HEADERS = ("katedra", "rok")

# Academic year, department and code. The timetable's code column is ``predmet``.
COURSE_KEY = ("rok", "katedra", "zkratka")
EVENT_COURSE_KEY = ("rok", "katedra", "predmet")

EVENT_TYPE = "typ_akce_zkr"
EVENT_TEACHERS = "vsichni_ucitele_ucit_idno"
EVENT_SLOT_COLUMNS = ("datum_od", "datum_do", "hodina_skut_od", "hodina_skut_do")

GUARANTORS = "garanti_ucit_idno"
COURSE_LONG_TEXT_COLUMNS = ("prehled_latky", "literatura")
HOURS_PER_WEEK_UNIT = "HOD/TYD"


@dataclass(frozen=True)
class Role:
    """A teaching role, with its catalogue columns and timetable event type."""

    name: str
    activity: str
    event_type: str
    names: str
    quantity: str
    unit: str

    @property
    def ids(self) -> str:
        """The column that lists the IDs of the role's teachers."""
        return f"{self.names}_ucit_idno"


LECTURER = Role(
    "lecturer",
    "lecture",
    "Př",
    "prednasejici",
    "jednotek_prednasek",
    "jednotka_prednasky",
)
TUTOR = Role(
    "tutor", "tutorial", "Cv", "cvicici", "jednotek_cviceni", "jednotka_cviceni"
)
SEMINAR_LEADER = Role(
    "seminar_leader",
    "seminar",
    "Se",
    "seminarici",
    "jednotek_seminare",
    "jednotka_seminare",
)
ROLES = (LECTURER, TUTOR, SEMINAR_LEADER)

# Maps each staff role in a catalogue record to its ID list column.
STAFF_LISTS = {"guarantor": GUARANTORS, **{role.name: role.ids for role in ROLES}}
QUANTITIES = tuple(role.quantity for role in ROLES)

# The scopes available on the audit form.
DEPARTMENT = "Katedra"
FACULTY = "Fakulta"
TEACHER = "Učitel"
PROGRAMME = "Studijní program"
SEARCH_TYPES = (DEPARTMENT, FACULTY, TEACHER, PROGRAMME)

# The study plan course category covered by a programme audit.
AUDITED_CATEGORY = "B"

REPORT_FORMATS = ("csv", "xlsx")
