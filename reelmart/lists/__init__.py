"""Ranked title lists. Each crawl yields one list, and a cleaned list is that crawl's cohort.

Every function supports any number of lists at once, and lists of any length.
"""
