"""Federated training of linear models without an intercept.

Implements FedSGD (McMahan et al., AISTATS 2017): each party computes a gradient on its local samples, and a coordinator
averages the gradients and updates the global weights. There are no privacy guarantees: gradients are exchanged in
plaintext, and a single Spark application can read every party's rows.
"""
