from pyspark.sql.functions import array, col, concat, lit, sequence, transform, when

from lakeload.learning import classifier


def test_classifier_learns_rare_terms_in_large_vocabulary(spark):
    common_terms = transform(
        sequence(lit(0), lit(999)), lambda n: (n + col("id") % 70 * 1000).cast("string")
    )
    rare_terms = array(concat(lit("rare "), "id"))
    df = spark.range(150).withColumn(
        "terms", when(col("id") < 140, common_terms).otherwise(rare_terms)
    )
    model = classifier.train(
        df, col("terms"), col("id").between(70, 144), penalty=1e-4, iterations=20
    )
    scored_rows = classifier.score(model, df.where("id >= 140"), col("terms")).collect()
    assert all(
        row.score > 0.8 if row.id <= 144 else row.score < 0.2 for row in scored_rows
    )
