"""Connected components of links."""

from pitwall.llm import components as module


def test_long_paths_are_joined_by_plans_that_read_their_links_twice_at_most(spark, monkeypatch, capsys):
    reads, stored = [], module.stored

    def watched(df, name):
        capsys.readouterr()
        df.explain()
        reads.append(capsys.readouterr().out.count("FileScan"))
        return stored(df, name)

    monkeypatch.setattr(module, "stored", watched)
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 3)]
    found = {r.node: r.component for r in module.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40, 60: 60}
    assert max(reads) <= 2
