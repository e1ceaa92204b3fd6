"""Country constants: code, person-country id and roster level.

A tenant's ``country`` is a number in the master data; orders and titles use
a two-letter code and person profiles a separate country id.  The roster is
taken at one hierarchy level per country.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Country:
    number: int
    code: str | None
    person_country_id: int | None
    roster_level: int


# Known countries: Peru is number 4 with code PE, person-country id 18 and
# roster level 3; Brazil is number 1 with code BR, person-country id 1 and
# roster level 5.
DEFAULT_COUNTRIES: dict[int, Country] = {
    4: Country(4, "PE", 18, 3),
    1: Country(1, "BR", 1, 5),
}


def resolve(country: int, countries: dict[int, Country] | None = None) -> Country:
    """Return the constants of ``country``; an unknown country is an error."""
    table = DEFAULT_COUNTRIES if countries is None else countries
    if country not in table:
        raise ValueError(f"unknown country {country}: no code or roster level configured")
    return table[country]


def country_code(country: int, countries: dict[int, Country] | None = None) -> str:
    c = resolve(country, countries)
    if not c.code:
        raise ValueError(f"country {country} has no country code configured")
    return c.code


def roster_level(country: int, countries: dict[int, Country] | None = None) -> int:
    return resolve(country, countries).roster_level


def country_code_column(country_col: str, countries: dict[int, Country] | None = None) -> Column:
    """Map a country-number column to its code; an unmapped number fails the task."""
    table = DEFAULT_COUNTRIES if countries is None else countries
    pairs = []
    for number, c in sorted(table.items()):
        if c.code:
            pairs += [F.lit(number), F.lit(c.code)]
    code = F.element_at(F.create_map(*pairs), F.col(country_col)) if pairs else F.lit(None).cast("string")
    return F.when(code.isNotNull(), code).otherwise(
        F.raise_error(F.concat(F.lit("no country code for country "), F.col(country_col).cast("string")))
    )
