"""Source models and the rows that they are fitted on and score."""

from threading import Event

from tidemark import jobs


def test_a_text_model_is_fitted_while_the_next_features_are_made(spark, monkeypatch):
    begun, together = Event(), []

    def source_rows(spark, folder, name, out):
        if name == "articles":
            together.append(begun.wait(20))
        return spark.range(1)

    def fit_rows(rows, name, out):
        if name == "posts":
            begun.set()
        return rows, spark.createDataFrame([(name, 1.0, 0.5, True)], "series string, reg_param double, val_mse double, chosen boolean")

    monkeypatch.setattr(jobs, "_source_rows", source_rows)
    monkeypatch.setattr(jobs, "_fit_rows", fit_rows)
    assert [r.model for r in jobs.select_on_validation(spark, "").collect()] == list(jobs.SOURCE_KEYS) and together == [True]
