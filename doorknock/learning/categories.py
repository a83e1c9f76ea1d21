"""Predict a contact's category from the tokens in its name using multinomial naive Bayes.

Training is a single aggregation, model size is bounded by the number of hashed features and the limit of 100
classes, and scoring requires no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, count, expr, when

from doorknock.functions.text import clean, words
from doorknock.functions.values import nested_literal

# Each class must cover at least 1/MAX_CLASSES of the categorised contacts, which caps the number of classes.
MAX_CLASSES = 100
# Every fifth labelled contact is held out for evaluation.
TEST_SPLIT_MODULUS = 5
NUM_HASH_FEATURES = 1 << 14


def find_classes(contacts_df: DataFrame) -> dict[str, int]:
    """Return the normalized categories frequent enough to train on, mapped to their training row counts."""
    counts_df = (
        contacts_df.groupBy(clean("category").alias("name"))
        .agg(
            count("*").alias("n"),
            expr(f"count_if(row_id % {TEST_SPLIT_MODULUS} != 0) AS n_train"),
        )
        .filter("name != ''")
    )
    frequent_df = counts_df.filter(
        col("n") * MAX_CLASSES >= counts_df.select(F.sum("n")).scalar()
    )
    return dict(sorted(frequent_df.select("name", "n_train").collect()))


def label_contacts(contacts_df: DataFrame, class_counts: dict[str, int]) -> DataFrame:
    """Return each contact's id, name, ``label`` (null unless its category is a known class) and ``split``."""
    cleaned_df = contacts_df.select(
        "row_id", "org_name", clean("category").alias("label")
    )
    labelled_df = cleaned_df.withColumn(
        "label", when(col("label").isin(list(class_counts)), col("label"))
    )
    split_expr = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN row_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    return labelled_df.withColumn("split", expr(split_expr))


def fit(labelled_df: DataFrame, class_counts: dict[str, int]) -> PipelineModel | None:
    """Fit the classifier on the training split, or return None if there are no training rows."""
    train_labels = [name for name, n_train in class_counts.items() if n_train]
    if not train_labels:
        return None
    label_index = (
        array_position(nested_literal(train_labels, "array<string>"), col("label")) - 1
    )
    train_df = labelled_df.filter("split = 'train'").select(
        words("org_name").alias("words"), label_index.alias("class_no")
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="class_no", smoothing=0.5),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=train_labels
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_categories(
    contacts_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Predict a category from ``org_name``, adding ``predicted`` and ``confidence`` columns."""
    if model is None:
        return contacts_df.selectExpr(
            "*", "string(NULL) AS predicted", "0D AS confidence"
        )
    scored_df = model.transform(contacts_df.withColumn("words", words("org_name")))
    return scored_df.select(
        *contacts_df.columns,
        "predicted",
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def evaluate_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the size of the test split and the model's accuracy on it."""
    return predictions_df.filter("split = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(predicted = label)) AS accuracy"
    )
