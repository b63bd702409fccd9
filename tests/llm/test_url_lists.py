from datetime import datetime

from marketlens.llm.url_lists import address, listed_captures

LOG = [("bad.example", 2, True), ("bad.example", 5, False), ("bad.example", 8, True),
       ("site.example/Spam/", 3, True), ("sub.bad.example", 4, True), ("sub.bad.example", 4, False),
       ("example", 20, True), (None, 1, True), ("x.example", None, True), ("bad.example", 2, True)]
URLS = ["http://bad.example/", "https://user@SUB.Bad.Example.:8080/a?b=/c#d", "notbad.example",
        "http://site.example/Spam/x/y", "http://site.example/Spammer", "//site.example/Spam", "", None,
        "http:///path", "mailto:someone"]


def at(day):
    return None if day is None else datetime(2024, 1, day)


def covering(url, day):
    """The longest entry active on a day, from the log and plain comparisons."""
    if not url or day is None:
        return None
    rest = url.split("://")[-1].removeprefix("//").split("?")[0].split("#")[0].split("@")[-1]
    host, _, path = rest.partition("/")
    host = host.split(":")[0].lower().rstrip(".")
    best = None
    for entry in {e for e, d, _ in LOG if e and d}:
        last = max(((d, on) for e, d, on in LOG if e == entry and d and d <= day), default=(0, False))
        name, _, under = entry.rstrip("/").partition("/")
        inside = (host == name and f"{path}/".startswith(f"{under}/") if under
                  else f".{host}".endswith(f".{name}"))
        if last[1] and inside and len(entry) > len(best or ""):
            best = entry
    return best and best.rstrip("/")


def test_captures_match_the_list_of_their_day(spark):
    log = spark.createDataFrame([(e, at(d), on) for e, d, on in LOG],
                                "entry string, changed_at timestamp, listed boolean")
    rows = [(i, url, at(day), "x") for i, (url, day) in enumerate(
        (u, d) for u in URLS for d in (1, 2, 4, 5, 7, 8, 20, None))]
    captures = spark.createDataFrame(rows + rows[:3],
                                     "capture_id long, url string, fetched_at timestamp, entry string")
    got = listed_captures(captures, log).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert r.entry == covering(r.url, r.fetched_at and r.fetched_at.day), r
    assert {r.entry for r in got} == {None, "bad.example", "site.example/Spam", "sub.bad.example", "example"}
    assert listed_captures(captures.limit(0), log).count() == 0
    assert {r.entry for r in listed_captures(captures, log.limit(0)).collect()} == {None}


def test_addresses(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select(address("url")).collect()
    assert [r[0] for r in rows] == [
        "bad.example/", "sub.bad.example/a", "notbad.example", "site.example/Spam/x/y",
        "site.example/Spammer", "site.example/Spam", None, None, None, "mailto"]
