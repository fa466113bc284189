"""Add device labels, domains, country and time columns to decoded events in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.timeparts import with_event_time
from clickstar.functions.urls import country_code, domain_of_authority, url_authority
from clickstar.functions.useragent import UNKNOWN, browser_family, device_type, os_family


def enrich_events(decoded: DataFrame) -> DataFrame:
    """``decoded`` plus browser, os, device_type, page_domain, referrer_domain,
    country_code, event_ts, event_hour, event_date and date_key.

    Each input is parsed once: URL authorities and time fields are computed in
    their own projection and the derived columns read them, so no regular
    expression runs twice on the same text. Labels are tested on an agent that is
    never NULL, which needs far less generated code: the JVM only interprets
    methods of more than 8,000 bytes.
    """
    agent, unknown = F.col("_agent"), F.col("user_agent").isNull()
    staged = decoded.withColumns(
        {
            "_page_auth": url_authority(F.col("current_url")),
            "_ref_auth": url_authority(F.col("referrer_url")),
            "_agent": F.coalesce("user_agent", F.lit("")),
        }
    )
    out = staged.withColumns(
        {
            "browser": F.when(unknown, F.lit(UNKNOWN)).otherwise(browser_family(agent)),
            "os": F.when(unknown, F.lit(UNKNOWN)).otherwise(os_family(agent)),
            "device_type": F.when(unknown, F.lit(UNKNOWN)).otherwise(device_type(agent)),
            "page_domain": domain_of_authority(F.col("_page_auth")),
            "referrer_domain": domain_of_authority(F.col("_ref_auth")),
        }
    ).drop("_page_auth", "_ref_auth", "_agent")
    out = out.withColumn("country_code", country_code(F.col("page_domain")))
    return with_event_time(out)
