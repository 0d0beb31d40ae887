"""Response times, returning problems and complaints near building sites against plain counts."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from builders import table
from pyspark.sql import functions as F

from civiclens.plans import neighborhoods
from civiclens.plans.follow_up import add_business_days, repeat_problem_episodes
from civiclens.plans.neighborhoods import near_before, permit_site_complaints


def test_business_days_skip_weekends(spark):
    days = [dt.date(2024, 2, 26) + dt.timedelta(days=n) for n in range(14)]
    for ahead in (1, 3, 5, 11):
        found = spark.createDataFrame([(d,) for d in days], "d date").select("d", add_business_days(F.col("d"), ahead)).collect()
        for day, due in found:
            workdays = [day + dt.timedelta(days=n) for n in range(1, 30) if (day + dt.timedelta(days=n)).weekday() < 5]
            assert due == workdays[ahead - 1]


def test_episodes_end_after_a_gap(spark):
    draw, start = random.Random(4), dt.datetime(2019, 12, 20)
    gap = dt.timedelta(hours=6)
    times = sorted(start + dt.timedelta(hours=draw.randrange(0, 1500)) for _ in range(300))
    times += [times[-1] + gap, times[-1] + 2 * gap + dt.timedelta(microseconds=1)]
    rows = [{"service_name": draw.choice(["Noise", " NOISE "]), "address": draw.choice(["1 A ST, X", "1 a st"]), "requested_datetime": t}
            for t in times]
    rows += [{"service_name": "Noise", "address": None, "requested_datetime": start}, {"service_name": "Noise", "address": " ,X", "requested_datetime": start},
             {"service_name": "Noise", "address": "1 A ST", "requested_datetime": None}]
    episodes = [[times[0]]]
    for before, time in zip(times, times[1:]):
        if time - before > gap:
            episodes.append([])
        episodes[-1].append(time)
    found = repeat_problem_episodes(table(spark, "service_requests", rows), gap).orderBy("episode").collect()
    assert [(r.episode, r.cases, r.first_requested, r.last_requested) for r in found] == [
        (n, len(e), e[0], e[-1]) for n, e in enumerate(episodes, 1)]
    assert {(r.service, r.address) for r in found} == {("noise", "1 A ST")}
    quiet = [None] + [(b[0] - a[-1]) / dt.timedelta(days=1) for a, b in zip(episodes, episodes[1:])]
    assert all(r.days_quiet == q or abs(r.days_quiet - q) < 1e-9 for r, q in zip(found, quiet))


def test_complaints_near_sites_anywhere_on_earth(spark):
    draw = random.Random(5)
    corners = [(37.77, -122.42), (0.0, 180.0), (89.9995, 10.0), (-33.9, 0.0)]

    def place() -> tuple[float, float]:
        lat, lon = draw.choice(corners)
        lon += draw.uniform(-0.001, 0.001) / max(math.cos(math.radians(lat)), 1e-3)
        return round(lat + draw.uniform(-0.0005, 0.0005), 6), round((lon + 180) % 360 - 180, 6)

    def moment() -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(0, 400))

    sites = [(n, *place(), moment(), draw.choice([None, moment()])) for n in range(60)]
    cases = [(*place(), moment(), draw.choice(["Noise Report", None])) for _ in range(600)]
    permits = table(spark, "permits", [
        {"record_id": n, "issued_date": since, "completed_date": until, "location": {"type": "Point", "coordinates": [lon, lat]}}
        for n, lat, lon, since, until in sites] * 2 + [{"record_id": 99, "issued_date": moment()}])
    requests = table(spark, "service_requests", [
        {"service_request_id": n, "service_name": "Noise", "agency_responsible": agency, "requested_datetime": asked, "lat": f"{lat:.6f}", "long": f"{lon:.6f}"}
        for n, (lat, lon, asked, agency) in enumerate(cases)] + [{"lat": "95", "long": "0", "requested_datetime": moment()}, {"lat": "NaN"}])

    def distance(a: tuple, b: tuple) -> float:
        p, q = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    wanted = {}
    for n, lat, lon, since, until in sites:
        until = until or dt.datetime(2024, 1, 15)
        if until > since:
            near = [(asked, agency) for *at, asked, agency in cases if distance((lat, lon), at) <= 100]
            spans = [(since - (until - since), since), (since, until)]
            wanted[n] = tuple(sum(a <= asked < b and (agency is not None or not noisy) for asked, agency in near)
                              for noisy in (False, True) for a, b in spans)
    found = permit_site_complaints(permits, requests, as_of=dt.date(2024, 1, 15)).collect()
    assert {r.record_id: (r.cases_before, r.cases_during, r.noise_before, r.noise_during) for r in found} == wanted
    assert len(found) == len(wanted) and sum(map(sum, wanted.values())) > 100


@pytest.mark.parametrize("at_once", [1, 50, 1 << 16])
def test_groups_near_or_apart_as_a_whole_give_the_counts_of_single_distances(at_once, monkeypatch):
    monkeypatch.setattr(neighborhoods, "PAIRS_AT_ONCE", at_once)
    draw = np.random.default_rng(6)
    sites, cases = (np.round(draw.uniform(0, 40, (n, 3))) for n in (70, 300))  # whole numbers, so places repeat
    sites[:20], cases[:50] = sites[0], sites[0]
    moments, asked = draw.integers(0, 90, (70, 3)), np.sort(draw.integers(0, 90, 300))
    near = ((sites[:, None] - cases) ** 2).sum(2) <= 15 ** 2
    wanted = (near[:, :, None] & (asked[:, None] < moments[:, None])).sum(1)
    assert (near_before(sites, moments, cases, asked, 15.0) == wanted).all()
    assert (near_before(sites, moments, cases[:0], asked[:0], 15.0) == 0).all()
