"""Iterative graph algorithms over the transfer network and the blockchain.

Each iteration checkpoints its state to shared scratch storage and releases the previous state.
This truncates lineage and limits recomputation after an executor failure to one iteration.
"""
