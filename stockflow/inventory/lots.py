"""FIFO lot matching and ageing of the stock on hand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit, to_date

from stockflow.functions.measures import line_amount, total
from stockflow.operators.ordering import running_max, running_sum, with_running_totals
from stockflow.storage import checkpoint

AGE_LIMITS = (30, 90, 180)


def with_age(movements: DataFrame) -> DataFrame:
    """Add each movement's ``age``, in calendar days before the ledger's latest movement."""
    as_of_date = movements.agg(to_date(F.max("date_mouvement"))).scalar()
    return movements.withColumn("age", datediff(as_of_date, to_date("date_mouvement")))


def match_lots(movements: DataFrame) -> DataFrame:
    """Match outflow units to inflows in FIFO order. Units exceeding total inflow get a null inflow id.

    A product's inflows map to consecutive intervals of cumulative quantity, as do its outflows. Every
    overlap between an inflow and an outflow begins at the start of one of them, so a single sweep
    finds all matches without comparing every outflow with every inflow.
    """
    flows = movements.filter("quantite != 0").selectExpr(
        "produit_id",
        "quantite > 0 AS inbound",
        "date_mouvement",
        "mouvement_id",
        "abs(quantite) AS size",
    )
    intervals = checkpoint(
        with_running_totals(
            flows,
            ["produit_id", "inbound"],
            ["date_mouvement", "mouvement_id"],
            stop=running_sum("size"),
        ).selectExpr(
            "produit_id",
            "inbound",
            "stop - size AS start",
            "stop",
            "mouvement_id AS id",
            "to_date(date_mouvement) AS day",
        )
    )
    # Append a synthetic inflow with a null id to cover any remaining demand.
    shortfalls = (
        intervals.groupBy("produit_id")
        .agg(expr("max(if(inbound, stop, 0)) AS start"), F.max("stop").alias("stop"))
        .filter("start < stop")
        .withColumn("inbound", lit(True))
    )
    candidate_matches = with_running_totals(
        intervals.unionByName(shortfalls, allowMissingColumns=True),
        ["produit_id"],
        ["start", "inbound"],
        lot=running_max(expr("if(inbound, struct(stop, id, day), NULL)")),
        demand=running_max(expr("if(inbound, NULL, struct(stop, id, day))")),
    )
    return candidate_matches.filter(
        "lot.stop > start AND demand.stop > start"
    ).selectExpr(
        "demand.id AS sortie_id",
        "lot.id AS entree_id",
        "produit_id",
        "least(lot.stop, demand.stop) - start AS units",
        "datediff(demand.day, lot.day) AS days_held",
    )


def stock_ageing(
    products: DataFrame, movements: DataFrame, limits: tuple[int, ...] = AGE_LIMITS
) -> DataFrame:
    """Bucket each product's stock on hand by age in days, and compute its value.

    Under FIFO, the units up to a given age equal the inflows up to that age, capped at the current
    stock. This needs only one aggregation and no sort.
    """
    received_aggs = [
        total("quantite", where=expr(f"quantite > 0 AND age <= {limit}")).alias(
            f"received_{limit}"
        )
        for limit in limits
    ]
    on_hand = (
        with_age(movements)
        .groupBy("produit_id")
        .agg(F.sum("quantite").alias("stock_actuel"), *received_aggs)
        .filter("stock_actuel > 0")
    )
    bucket_names = [f"age_{low + 1}_{high}" for low, high in zip((-1, *limits), limits)]
    bucket_names.append(f"age_over_{limits[-1]}")
    cumulative = [
        "0",
        *(f"least(stock_actuel, received_{limit})" for limit in limits),
        "stock_actuel",
    ]
    buckets = [
        expr(f"{upper} - {lower} AS {name}")
        for name, lower, upper in zip(bucket_names, cumulative, cumulative[1:])
    ]
    stock_value = line_amount("stock_actuel", "prix_unitaire").alias("stock_value")
    return products.join(on_hand, "produit_id").select(
        "produit_id", "stock_actuel", *buckets, stock_value
    )
