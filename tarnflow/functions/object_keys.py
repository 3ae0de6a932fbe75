"""Validation of object keys for uploaded files."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.paths import basename, extension
from tarnflow.functions.times import DATE_PATTERN, parse_timestamp

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class KeyPolicy:
    """File name requirements: a case-insensitive suffix, a case-sensitive token, and a date.

    Only the basename is validated, and a null key fails every check.
    """

    suffix: str
    token: str

    def checks(self, key: Column) -> dict[str, Column]:
        """Return a non-null boolean column per check, in the order failures are reported."""
        conditions = {
            "suffix": extension(key) == self.suffix.lower(),
            "token": basename(key).contains(self.token),
            "date": basename(key).rlike(_DATE_PATTERN),
        }
        return {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in conditions.items()
        }

    def failed_check(self, key: Column) -> Column:
        """Return the name of the first failed check, or null if all pass."""
        return F.coalesce(
            *(F.when(~passed, name) for name, passed in self.checks(key).items())
        )

    def is_valid(self, key: Column) -> Column:
        """Return whether the key passes all checks."""
        return self.failed_check(key).isNull()


def file_date(key: Column) -> Column:
    """Parse the first ``YYYY-MM-DD`` match in the basename; return null if missing or invalid."""
    return parse_timestamp(
        F.regexp_extract(basename(key), _DATE_PATTERN, 0), DATE_PATTERN
    ).cast("date")
