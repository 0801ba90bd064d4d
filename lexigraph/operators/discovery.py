"""Finding addresses to crawl next among the links of stored pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import links as link_rules
from lexigraph.functions.text import py_strip
from lexigraph.operators.crawl import latest_page_per_url
from lexigraph.operators.manifest import is_routed
from lexigraph.session import python_stage_partitions, ship_by_value

#: Scheme, user, host with port, and the rest.
ADDRESS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?]*@)?([^/?]*)(.*)$"


def address_form(url) -> Column:
    """A url without outer white space and fragment, its scheme and host in lower case."""
    whole = F.regexp_replace(py_strip(url), "(?s)#.*", "")
    scheme, user, host, rest = (F.regexp_extract(whole, ADDRESS, n) for n in range(1, 5))
    return F.when(whole.rlike(ADDRESS), F.concat(F.lower(scheme), user, F.lower(host), rest)).otherwise(whole)


def host_of(address) -> Column:
    """The host of an address in that form, without port; '' if it has none."""
    return F.regexp_replace(F.regexp_extract(address, ADDRESS, 3), r":\d*$", "")


def known_addresses(manifest: DataFrame, fetched_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """``url``: every address that is listed, was requested or is stored."""
    listed = manifest.select(F.replace("url", F.lit("&apos;"), F.lit("%27")).alias("url"))
    urls = listed.unionByName(fetched_pages.select("url")).unionByName(pages.select("url"))
    return urls.distinct().select(address_form("url").alias("url")).where("url is not null").distinct()


def discover_urls(manifest: DataFrame, fetched_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Addresses that stored pages link to and that are not known yet.

    Columns: url, linking_pages (different pages) and linking_sites (their different
    hosts).  ``pages`` are further stored pages (url, html) beside the latest usable
    fetch of each url.  A menu link on every page of a large site costs one row a task:
    links are first counted for each address and site.
    """
    ship_by_value(link_rules)
    stored = pages.select("url", "html").unionByName(latest_page_per_url(fetched_pages).select("url", "html"))
    stored = stored.where("url is not null and html is not null").repartition(python_stage_partitions(pages.sparkSession))
    found = stored.mapInPandas(link_rules.link_batches, link_rules.LINK_SCHEMA)
    found = found.select(address_form("link").alias("url"), address_form("page").alias("page")).where(host_of("url") != "").distinct()
    by_site = found.groupBy("url", F.nullif(host_of("page"), F.lit("")).alias("site")).agg(F.count("*").alias("pages"))
    linked = by_site.groupBy("url").agg(F.sum("pages").alias("linking_pages"), F.count("site").alias("linking_sites"))
    return linked.join(known_addresses(manifest, fetched_pages, pages), "url", "left_anti")


def crawl_list(found: DataFrame, manifest: DataFrame) -> DataFrame:
    """``source, url`` of the found addresses: a list for the next crawl.

    An address gets the source that routed lines of its host have, else an empty one."""
    sites = manifest.where(is_routed()).select(host_of(address_form("url")).alias("host"), "source")
    sites = sites.groupBy("host").agg(F.min("source").alias("source"))
    listed = found.select("url", host_of("url").alias("host")).join(sites, "host", "left")
    return listed.select(F.coalesce("source", F.lit("")).alias("source"), "url")
