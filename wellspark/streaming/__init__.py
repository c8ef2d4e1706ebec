"""Jobs that incrementally update tables as new report files arrive."""
