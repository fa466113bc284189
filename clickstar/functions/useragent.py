"""Browser, OS and device-type labels from a user agent, as native Column rules.

Each rule list is ordered: the first matching rule gives the label. Tests are
case-sensitive substring tests unless a rule says otherwise, so the whole chain
stays inside whole-stage codegen with no Python on the data path.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


UNKNOWN = "Unknown"


def _any(ua: Column, *needles: str) -> Column:
    return reduce(lambda a, b: a | b, [ua.contains(n) for n in needles])


def _all(ua: Column, *needles: str) -> Column:
    return reduce(lambda a, b: a & b, [ua.contains(n) for n in needles])


def _chain(ua: Column, rules, fallback: str) -> Column:
    expr = F.when(ua.isNull(), F.lit(UNKNOWN))
    for label, test in rules:
        expr = expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def browser_family(ua: Column) -> Column:
    """Browser family; 'Unknown' for NULL and 'Other' when no rule names it."""
    low = F.lower(ua)
    safari = _all(ua, "Version/", "Safari/")
    # Browser rules in priority order: (label, test).
    rules = [
        ("Other", low.contains("bot") | low.contains("crawl") | low.contains("spider")),
        ("Edge", ua.contains("Edg/")),
        ("Opera", ua.contains("OPR/")),
        ("Samsung Internet", ua.contains("SamsungBrowser/")),
        ("Chrome Mobile iOS", ua.contains("CriOS/")),
        ("Facebook", _any(ua, "FBAN/", "FBAV/")),
        ("Firefox", ua.contains("Firefox/")),
        ("Chrome Mobile", _all(ua, "Chrome/", "Mobile")),
        ("Chrome", ua.contains("Chrome/")),
        ("Mobile Safari", safari & _any(ua, "iPhone", "iPad", "iPod")),
        ("Safari", safari),
    ]
    return _chain(ua, rules, "Other")


def os_family(ua: Column) -> Column:
    """Operating-system family; 'Unknown' for NULL, 'Other' when no rule names it."""
    # OS rules in priority order: (label, test).
    rules = [
        ("Windows", ua.contains("Windows NT")),
        ("iOS", _any(ua, "iPhone", "iPad", "iPod")),
        ("Android", ua.contains("Android")),
        ("Chrome OS", ua.contains("CrOS")),
        ("Mac OS X", ua.contains("Mac OS X")),
        ("Linux", ua.contains("Linux")),
    ]
    return _chain(ua, rules, "Other")


def device_type(ua: Column) -> Column:
    """'Mobile', then 'Tablet', else 'Desktop'; 'Unknown' for NULL."""
    rules = [
        ("Mobile", _any(ua, "iPhone", "iPod") | _all(ua, "Android", "Mobile")),
        ("Tablet", _any(ua, "iPad", "Android")),
    ]
    return _chain(ua, rules, "Desktop")
