"""Hours without a weather report. The line here is made up for the test."""

from tarmac.plans import weather


def test_weather_lines_are_not_parsed_once_more_to_test_them(spark, capsys):
    lines = spark.range(1).selectExpr("concat(id, ',08:00:00 2024-03-08,tun') AS value")
    offsets = spark.createDataFrame([("tun", -60, 1)], "airport string, time_diff int, rows bigint")
    weather.weather_gaps(weather.weather_observations(lines, offsets)).explain()
    plan = capsys.readouterr().out.splitlines()
    assert [line for line in plan if "HashAggregate" in line]
    assert not [line for line in plan if "Filter" in line and "[a-z]{3}" in line]
