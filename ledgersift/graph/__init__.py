"""Graph algorithms on the payer-payee transfer graph, implemented as iterative joins.

Only transfers between two distinct known accounts create edges. Algorithms iterate until convergence,
saving intermediate state to the shared checkpoint directory.
"""
