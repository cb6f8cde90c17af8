"""Job plans: wiring the layers together, full and incremental refreshes, and the
named jobs that read a folder of landed tables."""
