"""Addresses in a plan of networks: each address belongs to the narrowest block that holds it.

No address is compared with all blocks. For each length that blocks have, 33 at
most, an address has one prefix; it is looked up by equality, and the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import strip
from fleetscope.operators.joins import checked_broadcast

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = r"\.".join([_OCTET] * 4)


def address_number(text: Column, more: str = "") -> Column:
    """Four decimal numbers 0-255 without leading zeros, joined by dots and followed by ``more``, as one number, else null."""
    pattern = f"^{ADDRESS}{more}\\z"
    octets = [F.regexp_extract(text, pattern, k).cast("long") * 256 ** (4 - k) for k in range(1, 5)]
    return F.when(text.rlike(pattern), sum(octets[1:], octets[0]))


def read_networks(plan: DataFrame) -> DataFrame:
    """``length, prefix, network, name`` of each different block of ``seq, cidr, name``.

    Entries other than ``address/length`` are ignored, and so are address bits
    beyond the length. Of a block's entries the smallest ``seq`` gives its name.
    """
    cidr, length = strip("cidr"), "/(3[0-2]|[12][0-9]|[0-9])"
    blocks = plan.select("seq", "name", address_number(cidr, length).alias("_address"),
                         F.when(cidr.rlike("/[0-9]{1,2}\\z"), F.substring_index(cidr, "/", -1).cast("int")).alias("length")).where("_address IS NOT NULL")
    start = F.col("prefix") * F.pow(F.lit(2), 32 - F.col("length")).cast("long")
    dotted = F.concat_ws(".", *[F.floor(start / 256 ** k) % 256 for k in (3, 2, 1, 0)])
    return blocks.withColumn("prefix", prefix("_address", F.col("length"))).groupBy("length", "prefix").agg(
        F.min_by(F.struct("name"), "seq")["name"].alias("name")).select("length", "prefix", F.concat_ws("/", dotted, "length").alias("network"), "name")


def prefix(address: str | Column, length: Column) -> Column:
    """The first ``length`` bits of an address as a number."""
    address = F.col(address) if isinstance(address, str) else address
    return F.floor(address / F.pow(F.lit(2), 32 - length)).cast("long")


def narrowest_network(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """``address, network`` for each different ``address`` (text) that lies in one of :func:`read_networks`."""
    lengths = sorted(r.length for r in networks.select("length").distinct().collect())  # 33 at most
    own = addresses.select("address", address_number(F.col("address")).alias("_number")).where("_number IS NOT NULL").distinct()
    tried = own.withColumn("length", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
    return tried.withColumn("prefix", prefix("_number", F.col("length"))).join(
        checked_broadcast(networks.select("length", "prefix", "network")), ["length", "prefix"]).groupBy("address").agg(
        F.max_by("network", "length").alias("network"))
