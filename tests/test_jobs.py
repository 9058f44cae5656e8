"""File-to-file jobs on small hand-made files, with round trips through every sink.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from tarmac import jobs

FLIGHTS_CSV = """tun,9:05 AM,XA101,Paris (CDG),Alpha Air,A320 (XA-AAA),green,Departed 9:20 AM,Friday Mar 08,departure
tun,9:05 AM,XA101,Paris (CDG),Alpha Air,A320 (XA-AAA),red,Departed 9:20 AM,Friday Mar 08,departure
tun,10:30 AM,XA102,Rome (FCO),Alpha Air,B738,,Arrived 10:25 AM,Friday Mar 08,arrival
tun,11:45 PM,XA103,Oslo (OSL),Beta Air,A321 (XA-AAB),,Departed 12:10 AM,Friday Mar 08,departure
tun,12:29 PM,XA104,Unknown,Beta Air,AT72 (XA-AAC),,Departed,Friday Mar 08,departure
tun,1:00 PM,XA105,Rome (FCO),Beta Air,B738,,Canceled,Friday Mar 08,departure
tun,2:00 PM,XA106,Rome (FCO),Beta Air,B738,,Landed 2:05 PM,Friday Mar 08,arrival
"""

STATS_CSV = """78%,,1.5,0.5,10:15 UTC,11:15 AM,tun
78%,,1.5,0.5,14:00 UTC,3:00 PM,tun
N/A,,N/A,2.0,23:30 UTC,12:30 AM,osl
4.5,,0.25,0.75,06:00 UTC,11:31 AM,del
"""

WEATHER_TXT = """Day: 8,Time: 08:00,Wind direction: 350°,Wind speed: 10 kt,Temperature: 14°C,Dew point: 8°C,Pressure: 1013 hPa,Visibility: Sky and visibility OK,08:00:00 2024-03-08,tun
Day: 8,Time: 08:00,Wind direction: 350°,Wind speed: 10 kt,Temperature: 14°C,Dew point: 8°C,Pressure: 1013 hPa,Visibility: Sky and visibility OK,08:00:00 2024-03-08,tun
Day: 8,Time: 08:20,Wind direction: 10°,Wind speed: 20 kt,Temperature: 16°C,Dew point: 10°C,Pressure: 1015 hPa,Visibility: 8 000 m,08:20:00 2024-03-08,tun
Day: 8,Time: 22:50,Wind direction: Variable,Wind speed: 2 kt,Temperature: -5°C,Dew point: -8°C,Pressure: 998 hPa,22:50:00 2024-03-08,osl
Day: 8,Time: 12:00,Temperature: 20°C,12:00:00 2024-03-08,zzz
garbage
"""

BOARD_CSV = """"Friday, Mar 08",,,,,,,
11:45 PM,XA103,Oslo (OSL),Beta Air,A321 (XA-AAB),,Departed 12:10 AM,"Friday, Mar 08 2024"
"Saturday, Mar 09",,,,,,,"Friday, Mar 08 2024"
6:00 AM,XA107,Rome (FCO),Alpha Air,,,Scheduled,"Saturday, Mar 09 2024"
,,,,,,,
"""


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tarmac-test-")


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def ts(s):
    return dt.datetime.strptime(s, "%m-%d %H:%M").replace(year=2024)


def test_airport_info_and_hourly_weather_jobs(spark, scratch):
    stats = write(f"{scratch}/stats", "airports_info.csv", STATS_CSV)
    lines = write(f"{scratch}/lines", "weather.txt", WEATHER_TXT)
    info = {r.airport: r for r in jobs.airport_info_job(spark, stats, f"{scratch}/info").collect()}
    assert (info["tun"].rating, info["tun"].time_diff) == (78.0, -60)
    assert (info["osl"].rating, info["osl"].arrival_delay_index, info["osl"].time_diff) == (None, None, -60)
    assert (info["del"].rating, info["del"].time_diff) == (4.5, -330)
    hourly = {(r.airport, r.rounded_hour): r for r in
              jobs.hourly_weather_job(spark, lines, stats, f"{scratch}/hourly").collect()}
    tun = hourly[("tun", ts("03-08 09:00"))]
    assert (tun.wind_direction, tun.wind_speed, tun.temperature, tun.dew_point, tun.pressure, tun.visibility) == (
        180.0, 15.0, 15.0, 9.0, 1014.0, 9000.0)
    osl = hourly[("osl", ts("03-09 00:00"))]
    assert (osl.wind_direction, osl.temperature, osl.visibility) == (None, -5.0, None)
    assert hourly[("zzz", None)].temperature == 20.0
    assert hourly[("", None)].temperature is None
