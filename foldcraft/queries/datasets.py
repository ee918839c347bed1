"""Dataset loaders and column definitions shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators.cleaning import LabelledBins
from foldcraft.operators.encoding import CategoricalEncoder
from foldcraft.operators.frames import array_to_columns
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.sources.tables import read_table

SEED = 42
FOLDS = 5

HOUSE_NUMERIC_COLUMNS = (
    "lotfrontage",
    "lotarea",
    "overallqual",
    "overallcond",
    "masvnrarea",
    "bsmtarea",
    "floor1area",
    "floor2area",
    "livingarea",
    "heatedarea",
    "taxedarea",
    "garagearea",
    "deckarea",
    "parcels",
)
HOUSE_NOMINAL_COLUMNS = ("zoning", "district", "bldgkind", "roofkind", "dealkind")
# Levels of the ordinal house columns in ascending order; "nan" represents a missing value.
HOUSE_ORDINAL_LEVELS = {
    "bsmtqual": ("nan", "NA", "Po", "Fa", "TA", "Gd", "Ex"),
    "bsmtcond": ("nan", "NA", "Po", "Fa", "TA", "Gd", "Ex"),
    "heatingqc": ("nan", "Po", "Fa", "TA", "Gd", "Ex"),
    "kitchenqual": ("nan", "Po", "Fa", "TA", "Gd", "Ex"),
    "fireplacequ": ("nan", "NA", "Po", "Fa", "TA", "Gd", "Ex"),
    "garagequal": ("nan", "NA", "Po", "Fa", "TA", "Gd", "Ex"),
    "garagecond": ("nan", "NA", "Po", "Fa", "TA", "Gd", "Ex"),
    "poolqc": ("nan", "NA", "Fa", "TA", "Gd", "Ex"),
    "street": ("Grvl", "Pave"),
    "alley": ("nan", "Grvl", "Pave"),
    "utilities": ("NoSeWa", "NoSewr", "AllPub"),
    "centralair": ("N", "Y"),
}
# A missing frontage or masonry veneer area means the house has none; a missing year means no remodel or no garage.
HOUSE_FILL_VALUES = {"lotfrontage": 0.0, "masvnrarea": 0.0}
HOUSE_DECADE_BINS = {
    "yearremodadd": LabelledBins.decades(1900, 2010, "no_remod"),
    "garageyrblt": LabelledBins.decades(1900, 2010, "no_garage"),
}
HOUSE_MAX_CORRELATION = 0.94

CAR_NUMERIC_COLUMNS = ("model_year", "mileage", "horsepower", "litres")
LOGGED_CAR_MODELS = ("boost_leafwise", "boost_depthwise", "boost_symmetric", "conv_net")

LOAN_NON_FEATURE_COLUMNS = ("id", "loan_status")
LOAN_NUMERIC_COLUMNS = (
    "age",
    "income",
    "emp_years",
    "loan_amount",
    "interest_rate",
    "income_share",
    "credit_years",
    "balance",
)
LOAN_STRING_COLUMNS = (
    "home_ownership",
    "loan_intent",
    "loan_grade",
    "prior_default",
    "branch",
)

FLOWER_NUMERIC_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SPECIES = {0: "Setosa", 1: "Versicolour", 2: "Virginica"}
# Inclusive upper bounds on petal length (cm) for classifying a flower as the first and second species.
PETAL_THRESHOLDS = (2.5, 4.8)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flowers table with one column per measurement."""
    return array_to_columns(
        table(spark, data_dir, "flowers").drop("tags"),
        "measures",
        FLOWER_NUMERIC_COLUMNS,
    )


def load_complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flowers that have all four measurements."""
    return flowers(spark, data_dir).dropna(subset=list(FLOWER_NUMERIC_COLUMNS))


def load_labelled_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training listings that have a price."""
    return table(spark, data_dir, "car_train").dropna(subset=["price"])


def house_preprocessor() -> Preprocessor:
    """Build a preprocessor that standardises numeric columns and applies ordinal and one-hot encoding."""
    encoder = CategoricalEncoder(
        ordinal=HOUSE_ORDINAL_LEVELS, one_hot=HOUSE_NOMINAL_COLUMNS
    )
    return Preprocessor(
        scaled=HOUSE_NUMERIC_COLUMNS, encoder=encoder, fill=HOUSE_FILL_VALUES
    )
