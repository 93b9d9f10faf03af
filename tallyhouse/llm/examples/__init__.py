"""Synthetic labelled examples for bootstrapping models until reviewed examples are available.

All names, numbers and credentials are randomly generated and do not come from real people.
"""
