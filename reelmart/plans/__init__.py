"""Pipeline jobs that read stored inputs and persist their outputs."""
