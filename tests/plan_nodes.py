"""Walk a physical plan."""


def children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def name(node):
    return node.nodeName()


def walk(node):
    yield node
    for k in children(node):
        yield from walk(k)


def single_partition_exchange(node):
    return name(node) == "Exchange" and "SinglePartition" in node.toString().split("\n")[0]
