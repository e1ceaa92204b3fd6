"""Country constants: codes, person-country ids and roster levels, and the errors for unknown ones."""

from __future__ import annotations

import pytest

from rosterline.functions import countries as C
from rosterline.operators import catalog
from rosterline.plans import queries as Q

from conftest import data_dir


def test_known_countries():
    assert (C.country_code(4), C.roster_level(4), C.resolve(4).person_country_id) == ("PE", 3, 18)
    assert (C.country_code(1), C.roster_level(1), C.resolve(1).person_country_id) == ("BR", 5, 1)


def test_unknown_country_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown country 7"):
        C.roster_level(7)
    with pytest.raises(ValueError, match="unknown country 7"):
        Q.current_roster(spark, data_dir("sf0.01"), country=7)


def test_country_without_code_fails_the_candidates(spark):
    only_levels = {4: C.Country(4, None, 18, 3)}
    folder = data_dir("sf0.01")
    roster = Q.current_roster(spark, folder)
    rules = Q.rules_by_category(spark, folder)
    with pytest.raises(Exception, match="no country code for country 4"):
        catalog.candidates(roster, rules, only_levels).collect()
    extra = {**C.DEFAULT_COUNTRIES, 4: C.Country(4, "XX", 18, 3)}
    codes = {r.country_code for r in catalog.candidates(roster, rules, extra).collect()}
    assert codes == {"XX"}
