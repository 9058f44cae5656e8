"""Tests of parsed values read stored or aggregated columns, so that no text is parsed once more for them.

All rows here are made up for the tests.
"""

import pytest

from tarmac.plans import prediction


class Reached(Exception):
    """Ends a fit as soon as its input is known."""


@pytest.fixture
def flights(spark, monkeypatch):
    def only_stored(rows):
        assert rows.inputFiles(), "the times of flights are tested before the flights are stored"
        raise Reached

    monkeypatch.setattr(prediction, "labelled", only_stored)
    return spark.sql("SELECT 'tun' AS airport, TIMESTAMP_NTZ '2024-03-08 09:05:00' AS expected_time")


def test_a_saved_model_learns_from_stored_flights(flights, tmp_path):
    with pytest.raises(Reached):
        prediction.save_model(flights, str(tmp_path / "model"))


def test_scored_flights_are_stored_first(flights):
    with pytest.raises(Reached):
        prediction.train_and_score(flights)
