-- Product-page link of every catalog product.
SELECT product_type, product_id,
  CASE
    WHEN product_type = 'HomeLoan' THEN 'compare.example/home-loans/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'TermDeposit' THEN 'compare.example/term-deposits/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'SavingsAccount' THEN 'compare.example/savings-accounts/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'BankAccount' THEN 'compare.example/bank-accounts/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'PersonalLoan' THEN 'compare.example/personal-loans/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'CreditCard' THEN 'compare.example/credit-cards/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'CarInsurance' THEN 'compare.example/car-insurance/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'HomeInsurance' THEN 'compare.example/home-insurance/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'TravelInsurance' THEN 'compare.example/travel-insurance/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'PetInsurance' THEN 'compare.example/pet-insurance/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'ShareAccount' THEN 'compare.example/share-trading/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'PrepaidTravelCard' THEN 'compare.example/travel-money/prepaid-travel-cards/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'MarginLoan' THEN 'compare.example/margin-loans/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'BusinessLoan' THEN 'compare.example/small-business/business-loans/information/' || lower(replace(provider_name, ' ', '-'))
    WHEN product_type = 'InternationalMoneyTransfer' THEN 'compare.example/international-money-transfer'
    ELSE ' ' END AS url
FROM product_master
