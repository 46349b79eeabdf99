"""Validate and apply requests submitted by staff.

Requests are processed in bulk, with the same result as processing them sequentially in `seq` order. Every
`decide_*` function returns its requests with a rejection `reason`, which is null for accepted requests.
"""
