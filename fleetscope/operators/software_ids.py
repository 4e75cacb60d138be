"""CPE 2.3 names for installed software, as staged projections.

Each stage adds one column from built-in expressions, so the plan stays one
whole-stage-codegen span with no Python.  Stages are separate ``withColumn``
calls on purpose: feeding one nested ``when`` tree into the next would copy
the tree into every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import cpe


def normalize_vendors(df: DataFrame, vendor_col: str = "vendor", out: str = "vendor_norm",
                      aliases: dict | None = None) -> DataFrame:
    """Canonical CPE vendor of every row (empty for maintainer lines and ``(none)``)."""
    return (df.withColumn("_vendor_clean", cpe.vendor_cleaned(vendor_col))
            .withColumn(out, cpe.vendor_aliased("_vendor_clean", aliases))
            .drop("_vendor_clean"))


def normalize_products(df: DataFrame, name_col: str = "name", vendor_col: str = "vendor",
                       out: str = "product_norm", vendor_out: str | None = None,
                       vendor_aliases: dict | None = None, product_aliases: dict | None = None) -> DataFrame:
    """Canonical CPE product of every row, dependent on its normalised vendor."""
    keep_vendor = vendor_out is not None
    vendor_out = vendor_out or "_vendor_norm"
    staged = normalize_vendors(df, vendor_col, vendor_out, vendor_aliases)
    staged = (staged.withColumn("_product_base", cpe.product_base(name_col))
              .withColumn("_product_vendor", cpe.product_for_vendor("_product_base", vendor_out))
              .withColumn(out, cpe.product_aliased("_product_vendor", vendor_out, product_aliases))
              .drop("_product_base", "_product_vendor"))
    return staged if keep_vendor else staged.drop(vendor_out)


def normalize_versions(df: DataFrame, version_col: str = "version", out: str = "version_norm") -> DataFrame:
    """Canonical CPE version: trimmed, cut at the first '+', empty as '*'."""
    return df.withColumn(out, cpe.normalize_version(version_col))


def format_cpe_columns(df: DataFrame, vendor: str, product: str, version: str,
                       out: str = "cpe", part: str = "a") -> DataFrame:
    return df.withColumn(out, cpe.format_cpe(vendor, product, version, part))


def _finish(staged: DataFrame, vendor: str, product: str, version: str) -> DataFrame:
    """Assemble ``cpe`` and ``cpe_match_type``; rows with neither vendor nor product get nulls."""
    has_name = (F.col(vendor) != "") | (F.col(product) != "")
    return (staged
            .withColumn("cpe", F.when(has_name, cpe.format_cpe(vendor, product, version)))
            .withColumn("cpe_match_type", F.when(has_name, F.lit("generated")))
            .drop(vendor, product, version))


def decorate_cpe_normalized(df: DataFrame, vendor_aliases: dict | None = None,
                            product_aliases: dict | None = None, overrides: dict | None = None) -> DataFrame:
    """Vendor -> product -> vendor override -> version -> CPE; row count unchanged.

    The alias and override tables default to the built-in ones; pass your own
    to extend or replace them.
    """
    staged = normalize_products(df, out="_p", vendor_out="_v0", vendor_aliases=vendor_aliases,
                                product_aliases=product_aliases)
    staged = (staged.withColumn("_v", cpe.vendor_overridden("_v0", "_p", overrides)).drop("_v0")
              .withColumn("_ver", cpe.normalize_version("version")))
    return _finish(staged, "_v", "_p", "_ver")


def decorate_cpe_raw(df: DataFrame) -> DataFrame:
    """Raw mode, the export default: trimmed, lower-cased names with spaces as '_'."""
    staged = (df.withColumn("_v", cpe.raw_vendor("vendor"))
              .withColumn("_p", cpe.raw_vendor("name"))
              .withColumn("_ver", cpe.raw_version("version")))
    return _finish(staged, "_v", "_p", "_ver")
