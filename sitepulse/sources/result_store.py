"""Store the current scored readings of each site and generation as JSON Lines.

Each result set is replaced atomically and in full, so readers never see a mix of old and new rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.names import file_stem
from sitepulse.operators.generations import check_generation
from sitepulse.operators.ordered import with_row_number
from sitepulse.schema import GENERATIONS, MEASURES, SET_KEY, TYPED_SCHEMA, WIRE_FIELDS
from sitepulse.session import use_balanced_scans
from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.sources.listings import FILE_KEY, listing
from sitepulse.sources.tables import create_empty_df
from sitepulse.workspace import checkpoint

_LINEAGE_SCHEMA = "file_id bigint, pos int"
RESULTS = Table(
    "results",
    f"site_id bigint, generation string, {_LINEAGE_SCHEMA}, {TYPED_SCHEMA}, "
    "features struct<type: int, values: array<double>>, prediction int, folder string",
    keys=SET_KEY,
    partition_by=("folder",),
    file_format="json",
    row_order=("file_id", "pos"),
)


def replace_results(delivery: Delivery, scored_df: DataFrame) -> None:
    """Overwrite the result sets present in ``scored_df``. ``file_id`` and ``pos`` are optional."""
    generation = F.col("generation")
    df = scored_df.unionByName(
        create_empty_df(scored_df.sparkSession, _LINEAGE_SCHEMA),
        allowMissingColumns=True,
    )
    derived_cols = {
        # The JSON form of a dense Spark ML vector.
        "features": F.struct(F.lit(1), F.array(*MEASURES)),
        # Legacy results may contain generation names that are not valid folder names.
        "folder": F.when(generation.isin(*GENERATIONS), generation).otherwise("other"),
    }
    delivery.write(RESULTS, df.withColumns(derived_cols))


def read_results(
    store: DeliveryStore,
    generations: Sequence[str] = GENERATIONS,
    as_of: int | None = None,
) -> DataFrame:
    """Read the stored results of the given generations, pruning all other partitions."""
    for generation in generations:
        check_generation(generation)
    return store.read(RESULTS, as_of, F.col("folder").isin(*generations)).drop("folder")


def list_result_files(
    store: DeliveryStore, generations: Sequence[str] = GENERATIONS
) -> DataFrame:
    """Return the current result files in the ``listing`` format, splitting shared files by site."""
    for generation in generations:
        check_generation(generation)
    df = store.read_with_origin(
        RESULTS, where=F.col("folder").isin(*generations)
    ).withColumns(
        {
            "file_stem": file_stem(F.col("stored_in")),
            "features": F.col("features.values"),
        }
    )
    record_cols = [*WIRE_FIELDS, "prediction", "features"]
    # Row numbering reads its input twice, so checkpoint to avoid repeating the expensive parsing.
    with use_balanced_scans(store.spark):
        parsed_df = checkpoint(df.select(*FILE_KEY, *RESULTS.row_order, *record_cols))
    numbered_df = with_row_number(parsed_df, FILE_KEY, RESULTS.row_order, "line_no")
    return listing(numbered_df.select(*FILE_KEY, "line_no", *record_cols))
