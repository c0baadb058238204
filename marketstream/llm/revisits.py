"""Give not-modified revisits of a web archive the response that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketstream.llm.texts import written

#: Header fields that a not-modified answer may renew in the stored response.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one page.

    Scheme, "www.", default ports, fragments, campaign parameters, the order of
    parameters and a closing slash don't matter; host names ignore case.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^https?://(www\.)?", "")
    address = F.regexp_replace(F.split_part(plain, F.lit("?"), F.lit(1)), r"/+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^[^/]*", 0)), r":(80|443)$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    fields = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("(?i)^utm_")))
    return F.concat(host, F.regexp_extract(address, r"^[^/]*(.*)$", 1),
                    F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case only, the last in order stays."""
    pairs = F.array_sort(F.map_entries(headers))
    names = F.array_distinct(F.transform(pairs, lambda e: F.lower(e["key"])))
    return F.coalesce(F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(pairs, lambda e: F.lower(e["key"]) == n), -1)["value"])),
        F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """(capture_id, outcome, response_id, headers, body) of every revisit in ``captures``.

    ``captures`` has capture_id, url, captured_at, kind ("response" or
    "revisit"), headers (map) and body.  A revisit goes with the latest response
    of its canonical URL captured before it; of several at one time, the one
    with the greatest id.  outcome is "resolved", "changed" if both name an
    entity tag or else a modification time and these differ, or "orphan" if there
    is no earlier response, no URL or no time.  A resolved revisit gets the
    response's body and headers, with the fields in ``RENEWED`` that it names
    itself in place of the old ones.  Captures without an id are left out; rows
    that repeat an id are copies and count once.

    The as-of join scans each URL in slices of time and hands on the last
    response of earlier slices, so a URL with a third of all captures isn't one
    task.  Bodies are fetched at the end, by id.
    """
    rows = captures.select("capture_id", "url", "captured_at", "kind", "headers", "body") \
        .where("capture_id is not null").withColumn("headers", _lower_names(F.col("headers")))
    # Addresses and validators are only compared, so short digests stand for them in the join by time.
    tag, modified = F.regexp_replace(F.col("headers")["etag"], "^W/", ""), F.col("headers")["last-modified"]
    validators = F.struct(F.when(tag.isNotNull(), F.xxhash64(tag)).alias("etag"), F.when(modified.isNotNull(), F.xxhash64(modified)).alias("modified"))
    events = written(rows.select("capture_id", F.unhex(F.md5(canonical_url(F.col("url")))).alias("page"), "captured_at",
                                 (F.col("kind") == "revisit").alias("revisit"), validators.alias("validators"))
                     .dropDuplicates(["capture_id"]).where("page is not null and captured_at is not null and revisit is not null")
                     .withColumn("slice", F.floor(F.unix_micros("captured_at") / (slice_seconds * 1_000_000))))
    response = F.when(~F.col("revisit"), F.struct("captured_at", "capture_id", "validators"))

    ends = events.groupBy("page", "slice").agg(F.max(response).alias("end"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("page", "slice", F.last("end", ignorenulls=True).over(before).alias("handed_on"))
    # Revisits come first among captures of one time, as only earlier responses count.
    upto = Window.partitionBy("page", "slice").orderBy("captured_at", F.col("revisit").desc(), "capture_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("latest", F.last(response, ignorenulls=True).over(upto)).where("revisit") \
        .join(ends.hint("rebalance"), ["page", "slice"]) \
        .select("capture_id", "validators", F.coalesce("latest", "handed_on").alias("source"))
    mine, theirs = F.col("validators"), F.col("source.validators")
    same = F.coalesce(mine["etag"] == theirs["etag"], mine["modified"] == theirs["modified"], F.lit(True))
    outcome = F.when(F.col("source").isNull(), "orphan").when(same, "resolved").otherwise("changed")
    found = found.select("capture_id", outcome.alias("outcome"), F.col("source.capture_id").alias("response_id"))

    full = rows.where("kind = 'response'").dropDuplicates(["capture_id"]).select(
        F.col("capture_id").alias("source"), F.col("headers").alias("stored"), "body")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(renewed, k))
    done = F.col("outcome") == "resolved"
    # A revisit that gets no body looks for its own id among the responses, so these revisits don't share a key.
    return rows.where("kind = 'revisit'").select("capture_id", "headers").dropDuplicates(["capture_id"]).join(found, "capture_id", "left") \
        .withColumn("source", F.when(done, F.col("response_id")).otherwise(F.col("capture_id"))).join(full, "source", "left").select(
            "capture_id", F.coalesce("outcome", F.lit("orphan")).alias("outcome"), "response_id",
            F.when(done, F.map_concat(kept, renewed)).alias("headers"), F.when(done, F.col("body")).alias("body"))
