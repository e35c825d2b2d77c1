"""Models against labels that they did not learn from, and graph search against brute force."""

import re

import numpy as np

from skidex.llm import page_text, toxicity, vector_graph
from skidex.llm.boosting import fit_trees, predict
from skidex.llm.tables import load
from tests.conftest import data_dir


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    found = toxicity.toxicity_scores(spark, folder).where("held_out").join(load(spark, folder, "labels"), "doc_id").toPandas()
    toxic, clean = found[found["toxic"] == 1], found[found["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.8 and clean["predicted"].mean() < 0.01


def test_main_text_of_other_layouts(spark):
    pages = load(spark, data_dir("sf0.01"), "pages")
    vocabulary, trees = page_text.train(pages)
    # made-up pages
    source = ("<body><div class='menu'><a href=/>Home</a></div><div class=post><h1>A &amp; B</h1><p>First words\n of the <b>text</b> go here, and on."
              "<p>Then more of them follow in a second paragraph.</div><div class='comments'><p>Nice one!</p></div><footer>Imprint</footer>")
    rows = spark.createDataFrame([(1, "u", source), (2, None, None), (3, "u", ""),
                                  (4, "u", "Only words,\n no element."), (5, "u", "Some <b>bold</b> and <a href=/>linked</a> words.")], "page_id long, url string, html string")
    texts = [r["text"] for r in page_text.with_main_text(rows, vocabulary, trees).orderBy("page_id").collect()]
    assert texts == ["A & B\n\nFirst words of the text go here, and on.\n\nThen more of them follow in a second paragraph.", "", "",
                     "Only words, no element.", "Some bold and linked words."]


def test_main_text_under_names_that_training_lacks(spark):
    """Lists, tables, code and captions stay; furniture goes, whatever it is called."""
    vocabulary, trees = page_text.train(load(spark, data_dir("sf0.01"), "pages"))
    # made-up pages
    path = "The old path climbs above the valley and reaches the hut after two hours. Take warm clothes, for the ridge is cold."
    snow = "Snow may lie in the upper bowl until June, and the last metres are steep. Ropes are fixed there, but bring a helmet."
    pages = [
        (f"<nav><a href=/>Home</a></nav><article><h1>Packing</h1><p>{path}</p><ul><li>rope</li><li>helmet</li></ul><p>{snow}</p></article>"
         "<footer>© 2024 Alp</footer>", ["Packing", path, "rope", "helmet", snow]),
        (f"<div class=k1><p>{path}</p><p>{snow}</p></div><div class=k2>Copyright 2024 Example Ltd</div>", [path, snow]),
        (f"<main><h1>Lifts</h1><p>{path}</p><table><tr><th>Lift</th><th>Opens</th></tr><tr><td>North</td><td>8:30</td></tr></table></main>",
         ["Lifts", path, "Lift", "Opens", "North", "8:30"]),
        (f"<div class=zz><a href=/>Home</a> <a href=/b>Blog</a></div><div class=yy><h1>Code</h1><p>{path}</p><pre>x = 1</pre><figure><img src=a>"
         f"<figcaption>The hut</figcaption></figure><p>{snow}</p></div><div class=ww>We use cookies. <button>OK</button></div>",
         ["Code", path, "x = 1", "The hut", snow]),
        (f"<div class=inhalt><h1>Hut</h1><p>{path}</p><p>{snow}</p><p>All rights reserved.</p></div>"
         "<div class=zuschriften><h3>3 Kommentare</h3><p>I was there last year.</p><p>Me too!</p></div>", ["Hut", path, snow, "All rights reserved."]),
    ]
    rows = spark.createDataFrame([(i, "u", f"<body>{source}</body>") for i, (source, _) in enumerate(pages)], "page_id long, url string, html string")
    found = page_text.with_main_text(rows.union(rows), vocabulary, trees).orderBy("page_id").collect()
    assert [r["text"] for r in found[::2]] == [r["text"] for r in found[1::2]] == ["\n\n".join(blocks) for _, blocks in pages]
    assert page_text.with_main_text(rows.limit(0), vocabulary, trees).count() == 0


def test_main_text_equals_the_articles(spark):
    """The given pages mark their main text with one element, which a plain pattern finds."""
    folder = data_dir("sf0.01")
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(spark, folder).collect()}
    for row in load(spark, folder, "pages").collect():
        article = re.search(r"<article>(.*?)(?:</article>|<footer>|$)", row["html"] or "", re.S)
        blocks = [text for _, text in page_text.Page(article[1]).blocks] if article else []
        assert found[row["page_id"]] == "\n\n".join(blocks)


def test_trees_learn_a_conjunction():
    x = np.random.default_rng(0).random((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    assert ((predict(fit_trees(x, y), x) > 0) == y).mean() > 0.97


def test_vector_links_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    points = np.repeat(centres, 10, axis=0) + 0.05 * rng.normal(size=(400, 16))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(points)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, points[0].tolist(), None), (404, points[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_graph.find_links(vectors)
    assert vector_graph.recall(vectors, found) >= 0.9
    by_id = {r["vec_id"]: r for r in found.collect()}
    assert len(by_id) == 405 and all(by_id[i]["n_links"] == 0 and by_id[i]["kept"] for i in (400, 401, 402, 403))
    assert by_id[404]["component_id"] == 0 and not by_id[404]["kept"]


def test_vector_groups_follow_chains_and_stars(spark):
    def turned(plane: int, degrees: float) -> np.ndarray:
        return np.cos(np.radians(degrees)) * np.eye(24)[0] + np.sin(np.radians(degrees)) * np.eye(24)[plane]

    # within 21.5 degrees vectors link: a chain's ends and a star's tips do not
    chain = [turned(1, 15 * i) for i in (0, 2, 4, 6, 1, 3, 5)]
    star = [*(turned(plane, 18) for plane in range(1, 9)), turned(1, 0)]
    rng = np.random.default_rng(4)
    loose = np.repeat(rng.normal(size=(60, 24)), 8, axis=0) + 0.27 * rng.normal(size=(480, 24))
    points = np.concatenate([chain, star, loose])
    labels = np.r_[np.zeros(len(chain)), np.ones(len(star)), np.full(len(loose), 2)].astype(int)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    lowest = np.arange(len(points))
    while (lower := np.where(linked, lowest, len(points)).min(axis=1)).tolist() != lowest.tolist():
        lowest = lower
    rows = [(i, v.tolist(), int(labels[i])) for i, v in enumerate(points)]
    found = vector_graph.find_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [r["component_id"] for r in found] == lowest.tolist()
    assert [r["n_links"] for r in found] == (linked.sum(axis=1) - 1).tolist()


def test_vector_links_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 100)
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(500, 24)), 4, axis=0) + 0.18 * rng.normal(size=(2000, 24))
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], "vec_id long, embedding array<double>, label int")
    found = vector_graph.find_links(vectors).orderBy("vec_id").toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert (found["n_links"] <= true).all() and found["n_links"].sum() >= 0.97 * true.sum()
