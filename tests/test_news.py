"""News files and the Latin-1 article reader, on stories made up for the test."""

import csv
import io
import os
import tempfile

from tidemark.session import scratch_path
from tidemark.sources.csv import read_articles_csv
from tidemark.sources.news import import_articles, records


def test_records():
    text = 'a,b\n1,"x, ""y""\nz"\n,\n"",2'
    assert list(records(text)) == list(csv.reader(io.StringIO(text))) == [["a", "b"], ["1", 'x, "y"\nz'], ["", ""], ["", "2"]]
    assert list(records("")) == [] and list(records("a\n")) == [["a"]] and list(records("a,")) == [["a", ""]]


def test_latest_version_and_rejects(spark):
    files = {"b.csv": 'headline,article_id,date,ws_content,extra\nNew,7,d2,"café, \n said",x\nShort,8\nNo id,x1,d,t,x\nFirst,9,d,t,x\nSecond,9,,"",x\n',
             "a.csv": "article_id,date,headline,ws_content\n7,d1,Old,text\n5,d1,Ã©, kept \n99999999999999999999,d,h,t\n", "c.csv": ""}
    rows = [(n, bytearray(t.encode("latin-1"))) for n, t in files.items()]
    out = scratch_path(spark, "news")
    got = import_articles(spark.createDataFrame(rows + rows[:1] + [("d.csv", None)], "file_name string, content binary"), out)
    assert sorted(map(tuple, got.collect())) == [(5, "d1", "Ã©", " kept "), (7, "d2", "New", "café, \n said"), (9, None, "Second", None)]
    rejects = {(r.file_name, r.fields[0]) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {("b.csv", "Short"), ("b.csv", "No id"), ("a.csv", "99999999999999999999")}


def test_article_reader_takes_latin_1(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="news-"), "articles.csv")
    with open(path, "wb") as file:
        file.write('article_id,date,headline,ws_content\n1,2018-12-11 10:00:00,"Über, alles","two\nlines, ""quoted"""\n'.encode("latin-1"))
    (row,) = read_articles_csv(spark, path).collect()
    assert (int(row.article_id), row.headline, row.ws_content) == (1, "Über, alles", 'two\nlines, "quoted"')
