"""Site domain and country code of a URL, as native string expressions.

The domain is the URL's whole authority (user info and port included) with every
lower-case 'www.' removed; the country code is the domain's last dot-separated
label, upper-cased. It is a domain suffix, not a geolocation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading C0 control characters and spaces are stripped; tab, CR and LF are removed everywhere.
_LEADING_JUNK = "".join(map(chr, range(0x21)))
_INNER_JUNK = "\t\r\n"
# Optional scheme, then '//' and the authority up to the first '/', '?' or '#'.
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def url_authority(url: Column) -> Column:
    """The authority part of ``url`` after cleaning; '' when there is no '//' part; NULL for NULL or ''."""
    cleaned = F.ltrim(url, F.lit(_LEADING_JUNK))
    for junk in _INNER_JUNK:
        cleaned = F.replace(cleaned, F.lit(junk), F.lit(""))
    return F.when(url.isNotNull() & (url != ""), F.regexp_extract(cleaned, _AUTHORITY, 1))


def domain_of_authority(authority: Column) -> Column:
    """NULL for an unbalanced bracket, else the authority with every 'www.' removed."""
    unbalanced = authority.contains("[") != authority.contains("]")
    return F.when(~unbalanced, F.replace(authority, F.lit("www."), F.lit("")))


def url_domain(url: Column) -> Column:
    """Authority of ``url`` without 'www.'; '' without '//', NULL for NULL, '' or an unbalanced bracket."""
    return domain_of_authority(url_authority(url))


def country_code(domain: Column) -> Column:
    """Upper-cased text after the last '.', NULL when the domain is NULL or has no dot."""
    return F.when(domain.contains("."), F.upper(F.substring_index(domain, ".", -1)))
