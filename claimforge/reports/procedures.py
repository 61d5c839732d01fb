"""Reports on procedure revenue, prices and billing providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from claimforge.functions.money import sum_money, share
from claimforge.operators.cooccurrence import frequent_pairs
from claimforge.operators.quantiles import (
    interpolated_quantiles,
    nearest_rank,
    values_at_ranks,
)
from claimforge.operators.ranking import top_k_with_rank
from claimforge.operators.skew import (
    equi_join,
    skew_aware_join,
    materialize_for_size_stats,
)
from claimforge.reports.revenue import payments_by_code
from claimforge.session import materialize_small_df


def top_procedures(fact: DataFrame, procedures: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k procedures by total payment, with descriptions and provider counts."""
    totals = (
        fact.dropna(subset="hcpcs_code")
        .groupBy("hcpcs_code")
        .agg(
            F.sum("total_services").alias("total_services"),
            sum_money("total_medicare_payment").alias("total_payment"),
        )
    )
    top_codes = materialize_small_df(
        top_k_with_rank(totals, "total_payment", "hcpcs_code", k)
    )
    # A distinct count shuffles most of its input, so filter to the top k codes first.
    is_top_code = col("hcpcs_code").isin(
        [row.hcpcs_code for row in top_codes.collect()]
    )
    provider_counts = (
        fact.where(is_top_code)
        .groupBy("hcpcs_code")
        .agg(count_distinct("provider_id").alias("provider_count"))
    )
    return (
        provider_counts.join(procedures.where(is_top_code), "hcpcs_code")
        .join(top_codes, "hcpcs_code")
        .select(
            "hcpcs_code",
            "rank_no",
            "hcpcs_desc",
            "drug_indicator",
            "provider_count",
            "total_services",
            col("total_payment").cast("double"),
        )
        .orderBy("rank_no")
    )


def top_procedures_per_type(
    fact: DataFrame, providers: DataFrame, k: int = 10
) -> DataFrame:
    """Return each provider type's top k procedures by payment, with their share of its revenue."""
    claims = fact.dropna(subset=["hcpcs_code", "total_medicare_payment"])
    totals = materialize_for_size_stats(
        payments_by_code(claims, providers, "provider_type")
    )
    top_codes = top_k_with_rank(
        totals, "total_payment", "hcpcs_code", k, per=["provider_type"]
    )
    type_totals = totals.groupBy("provider_type").agg(
        F.sum("total_payment").alias("type_total")
    )
    return equi_join(top_codes, type_totals, ["provider_type"]).select(
        "provider_type",
        "hcpcs_code",
        "rank_no",
        col("total_payment").cast("double"),
        share("total_payment", "type_total").alias("type_share"),
    )


def price_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact charge percentiles and the median payment for each procedure."""
    charge_col = "avg_submitted_charge"
    payment_col = "avg_medicare_payment"
    prices = fact.dropna(subset="hcpcs_code").unpivot(
        "hcpcs_code", [charge_col, payment_col], "measure", "price"
    )
    quantiles = interpolated_quantiles(
        prices.withColumn("is_charge", col("measure") == charge_col),
        ["hcpcs_code", "is_charge"],
        "price",
        {"p10": 0.1, "median": 0.5, "p90": 0.9},
    )

    def get_charge_stat(name: str) -> Column:
        return F.max(when(col("is_charge"), col(name)))

    return quantiles.groupBy("hcpcs_code").agg(
        get_charge_stat("value_count").alias("claim_rows"),
        *(
            get_charge_stat(name).alias(f"charge_{name}")
            for name in ("p10", "median", "p90")
        ),
        F.max(when(~col("is_charge"), col("median"))).alias("payment_median"),
    )


def charge_outliers(
    clean_df: DataFrame, min_peers: int = 11, iqr_factor: float = 3.0
) -> DataFrame:
    """Return claims whose charge exceeds Q3 + `iqr_factor` * IQR for their peer group.

    A peer group contains claims with the same procedure code and place of service.
    """
    peer_keys = ["hcpcs_code", "place_of_service"]
    charge_col = "avg_submitted_charge"
    claims = clean_df.dropna(subset=peer_keys).select(
        "provider_id", *peer_keys, charge_col
    )
    quartiles = {"charge_q1": nearest_rank(1, 4), "charge_q3": nearest_rank(3, 4)}
    q1, q3 = map(col, quartiles)
    thresholds = (
        values_at_ranks(claims, peer_keys, charge_col, quartiles)
        .withColumnRenamed("value_count", "peer_rows")
        .where(col("peer_rows") >= min_peers)
        .withColumn("upper_fence", q3 + iqr_factor * (q3 - q1))
    )
    return skew_aware_join(
        claims, materialize_for_size_stats(thresholds), peer_keys
    ).where(col(charge_col) > col("upper_fence"))


def facility_office_gap(clean_df: DataFrame) -> DataFrame:
    """Compare facility and office payment per service for codes billed in both settings."""
    places = {"facility": "F", "office": "O"}
    place = col("place_of_service")
    services = col("total_services")
    payment = col("avg_medicare_payment")

    def sum_for_place(code: str, value: Column) -> Column:
        return F.sum(when(place == code, value))

    return (
        clean_df.where((payment > 0) & place.isin(*places.values()))
        .dropna(subset="hcpcs_code")
        .groupBy("hcpcs_code")
        .agg(
            *(
                sum_for_place(code, services).alias(f"{name}_services")
                for name, code in places.items()
            ),
            *(
                (
                    sum_for_place(code, services * payment)
                    / sum_for_place(code, services)
                ).alias(f"{name}_payment")
                for name, code in places.items()
            ),
        )
        .dropna(subset=["facility_services", "office_services"])
        .withColumn("office_to_facility", share("office_payment", "facility_payment"))
    )


def market_concentration(clean_df: DataFrame) -> DataFrame:
    """Compute the top provider's market share and the Herfindahl index per state and procedure."""
    market_keys = ["state", "hcpcs_code"]
    services = col("services")
    total = F.sum(services)
    return (
        clean_df.dropna(subset=[*market_keys, "provider_id"])
        .groupBy(*market_keys, "provider_id")
        .agg(F.sum("total_services").alias("services"))
        .groupBy(*market_keys)
        .agg(
            count("*").alias("provider_count"),
            total.alias("total_services"),
            share(F.max(services), total).alias("top_share"),
            share(F.sum(services * services), total * total).alias("concentration"),
        )
    )


def co_billed_procedures(fact: DataFrame, min_providers: int = 5) -> DataFrame:
    """Return procedure pairs billed by the same providers.

    A lift above 1 means the pair co-occurs more often than expected by chance.
    """
    pairs = frequent_pairs(fact, "provider_id", "hcpcs_code", min_providers)
    lift = share(
        col("owners_both").cast("double") * col("all_owners"),
        col("owners_a").cast("double") * col("owners_b"),
    )
    return pairs.select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        *(
            col(f"owners_{side}").alias(f"providers_{side}")
            for side in ("both", "a", "b")
        ),
        lift.alias("lift"),
    )


def frequent_procedures(claims: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the codes that appear in at least `min_share` of the rows with a non-null code.

    Map-side partial aggregation makes exact counts no more expensive than a sketch.
    """
    counts = materialize_for_size_stats(
        claims.dropna(subset="hcpcs_code").groupBy("hcpcs_code").count()
    )
    total = counts.select(F.sum("count")).scalar()
    return counts.where(share("count", total) >= min_share).select(
        "hcpcs_code", col("count").alias("approx_rows"), total.alias("total_rows")
    )
