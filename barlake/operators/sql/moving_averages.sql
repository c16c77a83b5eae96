SELECT ticker, date, close, ma_7, ma_30, ma_90 FROM daily WHERE listed
