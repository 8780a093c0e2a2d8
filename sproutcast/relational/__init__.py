"""Lookup, ranking, versioning and reshaping helpers that avoid task skew from hot keys and large groups."""
