"""Base class and finding key shared by all audit rules."""

from dataclasses import dataclass

from rosterlens.schema import COURSE_KEY

# A finding records that a course violates a rule. ``idno`` is the teacher involved, if any.
FINDING_KEY = ("rule", *COURSE_KEY, "idno")


@dataclass(frozen=True)
class Rule:
    """A named audit rule with the file ``stem`` and ``columns`` of its report."""

    name: str
    stem: str
    columns: tuple[str, ...]

    @property
    def premise(self) -> str:
        """The ``count_events`` column that must be positive for the rule to apply to a course."""
        return "events"

    @property
    def sorted_by(self) -> str | None:
        """The sort column of the written report, or None if it is unsorted."""
        return None

    def sources(self) -> list[str]:
        """Return the rule family's source column for each of the report's ``columns``."""
        return list(self.columns)

    def layout(self) -> list[str]:
        """Return SQL expressions that select the report's columns from the rule family's rows."""
        return [
            f"{source} AS {name}" for source, name in zip(self.sources(), self.columns)
        ]
