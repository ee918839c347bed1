"""Tree, kernel SVM and neural network models. Each trains on the first 80% of a table and predicts the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import CLASSIFICATION, REGRESSION
from foldcraft.models.recipe import Recipe
from foldcraft.models.registry import ModelFamily, get_model_family
from foldcraft.operators.folds import holdout, split_fold
from foldcraft.queries.datasets import load_complete_flowers, load_labelled_cars, table


def _predict_holdout(
    df: DataFrame, family: ModelFamily, **feature_settings
) -> DataFrame:
    train_df, holdout_df = split_fold(holdout(df, 20), 1)
    # The highest ids may be concentrated in a few partitions; repartition so scoring doesn't leave most cores idle.
    if (n_partitions := df.rdd.getNumPartitions()) > 1:
        holdout_df = holdout_df.repartition(n_partitions, "id")
    return (
        Recipe(family.preprocessor(df, **feature_settings), family.learner)
        .fit(train_df)
        .transform(holdout_df)
    )


def _predict_holdout_prices(
    spark: SparkSession, sf_dir: str, family: ModelFamily
) -> DataFrame:
    """Predict holdout car prices, label-encoding categories in order of first appearance.

    Engine names sort by horsepower, so with sorted codes trees would treat an unseen engine as the least powerful.
    """
    cars_df = load_labelled_cars(spark, sf_dir).drop("seller_id", "seller_note")
    return _predict_holdout(cars_df, family, label_by_appearance=True).select(
        "id", "price", "prediction"
    )


def tree_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify flower species with a decision tree."""
    tree = get_model_family(
        "tree", CLASSIFICATION, label="target", max_depth=10, min_leaf=4
    )
    return _predict_holdout(load_complete_flowers(spark, sf_dir), tree).select(
        "id", "target", "prediction"
    )


def tree_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict car prices with a regression tree."""
    tree = get_model_family("tree", REGRESSION, label="price", max_depth=10, min_leaf=4)
    return _predict_holdout_prices(spark, sf_dir, tree)


def forest_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict loan class probabilities with a random forest of 200 trees."""
    forest = get_model_family("forest", CLASSIFICATION, label="loan_status")
    predictions_df = _predict_holdout(table(spark, sf_dir, "loan_train"), forest)
    return predictions_df.select("id", "loan_status", "probability", "prediction")


def forest_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict house prices with a random forest of 200 trees."""
    forest = get_model_family("forest", REGRESSION, label="saleprice")
    return _predict_holdout(table(spark, sf_dir, "house_train"), forest).select(
        "id", "saleprice", "prediction"
    )


def extra_trees_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the category dataset with 200 randomised trees, each trained on all rows (no bootstrapping)."""
    extra_trees = get_model_family("extra_trees", CLASSIFICATION, label="target")
    predictions_df = _predict_holdout(
        table(spark, sf_dir, "category_train"), extra_trees
    )
    return predictions_df.select("id", "target", "probability", "prediction")


def extra_trees_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict house prices with 200 randomised trees, each trained on all rows (no bootstrapping)."""
    extra_trees = get_model_family("extra_trees", REGRESSION, label="saleprice")
    return _predict_holdout(table(spark, sf_dir, "house_train"), extra_trees).select(
        "id", "saleprice", "prediction"
    )


def balanced_boosted_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the category dataset with 100 gradient-boosted trees, upweighting the minority class."""
    boosting = get_model_family(
        "boosting", CLASSIFICATION, label="target", balanced=True
    )
    predictions_df = _predict_holdout(table(spark, sf_dir, "category_train"), boosting)
    return predictions_df.select("id", "target", "probability", "prediction")


def multiclass_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the three flower species one-vs-rest with a boosting preset of 100 trees."""
    boosting = get_model_family("sampled_boosting", CLASSIFICATION, label="target")
    return _predict_holdout(load_complete_flowers(spark, sf_dir), boosting).select(
        "id", "target", "prediction"
    )


def boosted_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict car prices with 100 gradient-boosted trees."""
    boosting = get_model_family("boosting", REGRESSION, label="price")
    return _predict_holdout_prices(spark, sf_dir, boosting)


def kernel_svm_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify loans with an RBF-kernel SVM, and convert its margins to probabilities."""
    svm = get_model_family("svm", CLASSIFICATION, label="loan_status")
    predictions_df = _predict_holdout(table(spark, sf_dir, "loan_train"), svm)
    return predictions_df.select(
        "id", "loan_status", "margin", "probability", "prediction"
    )


def kernel_svm_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict house prices from six numeric features with an RBF-kernel regression that is robust to outliers."""
    feature_cols = (
        "livingarea",
        "overallqual",
        "yearbuilt",
        "lotarea",
        "bsmtarea",
        "garagearea",
    )
    houses_df = table(spark, sf_dir, "house_train").select(
        "id", "saleprice", *feature_cols
    )
    svm = get_model_family(
        "svm", REGRESSION, label="saleprice", gamma=1 / len(feature_cols)
    )
    return _predict_holdout(houses_df, svm).select("id", "saleprice", "prediction")


def neural_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict loan class probabilities with a neural network of 100 and 50 hidden units, using early stopping."""
    network = get_model_family("network", CLASSIFICATION, label="loan_status")
    predictions_df = _predict_holdout(table(spark, sf_dir, "loan_train"), network)
    return predictions_df.select("id", "loan_status", "probability", "prediction")


def neural_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict car prices with a neural network of 128 and 64 hidden units, trained for 20 epochs."""
    network = get_model_family(
        "dropout_network", REGRESSION, label="price", dropout=0.1, batch_size=128
    )
    return _predict_holdout_prices(spark, sf_dir, network)
