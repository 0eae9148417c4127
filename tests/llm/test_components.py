import random

from starcast.llm.components import label_components
from tests.compare import assert_same_rows, create_df


def test_labels_chain_and_star_components_with_min_node_across_blocks(spark):
    chain = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1500, 1800)),
        (3000, 3001),
        (3001, 3000),
    ]
    expected = [(node, min(chain)) for node in chain] + [
        (node, 1500) for node in [2000, *range(1500, 1800)]
    ]
    components = label_components(
        create_df(spark, edges, "a LONG, b LONG"), block_links=200
    )
    assert_same_rows(components, [*expected, (3000, 3000), (3001, 3000)])
